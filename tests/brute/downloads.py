"""Reference implementations for parsing API pages and CSV exports and assessing fetch runs."""

import csv
import json
import math
import re

from tests.brute.geometry import load_json
from tests.brute.keys import NUMBER_PATTERN, distinct, group_by

csv.field_size_limit(1 << 30)


def as_object(value):
    return value if type(value) is dict else {}


def parse_response_records(response):
    """Return the records in a response, or None if the request failed or the body is malformed."""
    records = as_object(load_json(response["body"])).get("records")
    return (
        list(map(as_object, records))
        if response["http_status"] == 200 and type(records) is list
        else None
    )


def extract_page_records(responses):
    """Return the records from each page's first valid response, keyed by run ID, page start and position."""
    records_by_page = {}
    for response in sorted(responses, key=lambda row: row["page_id"]):
        if (records := parse_response_records(response)) is not None:
            records_by_page.setdefault(
                (response["run_id"], response["page_start"]), records
            )
    return {
        (*page, position): record
        for page, records in records_by_page.items()
        for position, record in enumerate(records)
    }


def split_line(line):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^";]*)'
    if not line or not re.fullmatch(f"{field_pattern}(?:;{field_pattern})*", line):
        return None
    return next(csv.reader([line], delimiter=";")) if '"' in line else line.split(";")


def parse_exports(lines):
    """Return each export's well-formed lines, padded to the header width and keyed by run ID and line number."""
    exports = {}
    for run_id, run_lines in group_by(lines, "run_id").items():
        texts = {
            row["line_no"]: row["line_text"].removesuffix("\r") for row in run_lines
        }
        if header := split_line(texts.pop(0, "").removeprefix("\N{BYTE ORDER MARK}")):
            exports[run_id] = {0: header}
            for line_no, values in zip(texts, map(split_line, texts.values())):
                if values and len(values) <= len(header):
                    exports[run_id][line_no] = values + [""] * (
                        len(header) - len(values)
                    )
    return exports


def header_name(name):
    return "_".join(name.strip().split(" "))


def export_fields(export, normalize_name=str.strip):
    """Return an export's data rows as dictionaries. For duplicate column names, keep the first column."""
    names = list(map(normalize_name, export[0]))
    return [
        dict(zip(names[::-1], values[::-1]))
        for line_no, values in export.items()
        if line_no
    ]


def assess_runs(tables):
    """Annotate each run with its verdict, source, `records` (as field dictionaries) and `is_current` flag."""
    exports = parse_exports(tables["export_lines"])
    page_records = group_by(
        extract_page_records(tables["record_pages"]).items(), lambda item: item[0][0]
    )
    attempts = group_by(
        tables["record_pages"], lambda row: (row["run_id"], row["page_start"])
    )
    failed_run_ids = {
        run_id
        for (run_id, _), responses in attempts.items()
        if all(parse_response_records(r) is None for r in responses)
    }
    runs = []
    for run in sorted(
        tables["fetch_runs"], key=lambda row: (row["started_at"], row["run_id"])
    ):
        run_id, total = run["run_id"], run["nhits"]
        reasons = {
            "no_total": total is None,
            "too_large": run["datasetid"] == "trees" and (total or 0) > 9000,
            "failed_page": run_id in failed_run_ids,
            "short": len(page_records[run_id]) < (total or 0),
            "complete": True,
        }
        verdict = next(reason for reason, applies in reasons.items() if applies)
        if verdict == "complete":
            source = "pages"
            records = [
                as_object(record.get("fields")) for _, record in page_records[run_id]
            ]
        else:
            source, records = (
                ("export", export_fields(exports[run_id]))
                if run_id in exports
                else ("none", [])
            )
        feed = run["datasetid"], run["feed_id"]
        runs.append(
            run
            | {"verdict": verdict, "source": source, "records": records, "feed": feed}
        )
    latest_run_ids = {
        run["run_id"]
        for run in distinct([run for run in runs if run["source"] != "none"], "feed")
    }
    return [run | {"is_current": run["run_id"] in latest_run_ids} for run in runs]


def cast_value(value, sql_type):
    text = value if type(value) is str else json.dumps(value)
    if value is None or value == "":
        return None
    if sql_type == "string":
        return text
    if sql_type == "double":
        return (
            float(text)
            if re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text))
            else None
        )
    limit = 2 ** (31 if sql_type == "int" else 63)
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def cast_record(fields, column_types):
    record = {
        name: cast_value(fields.get(name), sql_type)
        for name, sql_type in column_types.items()
    }
    if "geom_coordinates" in column_types:
        geom = fields.get("geom")
        geom = as_object(load_json(geom) if type(geom) is str else geom)
        record["geom_type"] = geom.get("type")
        record["geom_coordinates"] = (
            None if geom.get("coordinates") is None else json.dumps(geom["coordinates"])
        )
    return record


def leaves(value, prefix=""):
    for name, child in value.items():
        yield from (
            leaves(child, f"{prefix}{name}.")
            if type(child) is dict
            else [(prefix + name, child)]
        )
