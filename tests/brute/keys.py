"""Reference implementations for district code parsing, category normalization and record deduplication."""

import re
from collections import defaultdict
from decimal import Decimal

DISTRICT_CODES = [str(code) for code in range(75001, 75021)]
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def from_label(label):
    stripped = label or ""
    for affix in ("PARIS ", "E ARRDT", "ER ARRDT"):
        stripped = "".join(stripped.split(affix))
    return (
        from_postcode(str(75000 + int(stripped)))
        if re.fullmatch("[0-9]{1,2}", stripped)
        else None
    )


def from_postcode(postcode):
    return next(
        (code for code in DISTRICT_CODES if (postcode or "").startswith(code)), None
    )


def from_any(value):
    text = (value or "").strip()
    number = Decimal(text) if re.fullmatch(NUMBER_PATTERN, text) else 0
    return from_postcode(text) or next(
        (code for code in DISTRICT_CODES if int(code) <= number < int(code) + 1), None
    )


def normalize_category(text):
    return (text or "").strip(" ").lower() or None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def distinct(rows, key):
    return list({row[key]: row for row in rows}.values())


def latest_records(rows, id_column):
    sorted_rows = sorted(
        rows, key=lambda row: (row["record_timestamp"], row["recordid"])
    )
    return distinct(
        [row for row in sorted_rows if row[id_column] is not None], id_column
    )


def heatwave_refuges(cooling_spaces):
    return [
        row
        for row in latest_records(cooling_spaces, "identifiant")
        if normalize_category(row["canicule_ouverture"]) == "oui"
    ]
