"""Tests for license detection. The text surrounding the license notices is synthetic."""

import random
import textwrap

import pyarrow.parquet as pq
import pytest

from cityshade.llm import jobs
from cityshade.llm.license_templates import GRANTS, TEMPLATES
from cityshade.llm.licenses import scan_licenses
from tests.llm import corpus


def scan_texts(spark, texts, **options):
    return (
        scan_licenses(corpus.documents(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_each_template_regardless_of_context(spark):
    rng, texts = random.Random(0), []
    for _, license_text in TEMPLATES * 5:
        comment_block = textwrap.indent(textwrap.fill(license_text.upper(), 50), " * ")
        prefix, suffix = (
            " ".join(corpus.prose(rng, rng.choice([0, 1, 7, 200]))) for _ in range(2)
        )
        texts.append(f"{prefix}\n{rng.choice([license_text, comment_block])}\n{suffix}")
    assert [row.licenses for row in scan_texts(spark, texts)] == [
        [name] for name, _ in TEMPLATES * 5
    ]


def test_reports_wording_differences(spark):
    ((notice,),) = (
        row.notices
        for row in scan_texts(
            spark, ["Read this. " + GRANTS["MIT"].replace("merge", "combine")]
        )
    )
    assert (notice.license, notice.start, notice.missing, notice.added) == (
        "MIT",
        2,
        ["merge"],
        ["combine"],
    )
    assert notice.stop - notice.start == 49 and notice.saving > 0.5


def test_no_false_positives_on_similar_text(spark):
    texts = [
        "Licensed under the GNU General Public License, version 1.",
        "Licensed under the GNU Lesser General Public License, version 2.",
        "Licensed under CC BY-NC 3.0.",
        "This is not released under the MIT License.",
        "A driving license gives no rights to the software in the car.",
    ]
    assert [row.licenses for row in scan_texts(spark, texts)] == [[]] * len(texts)


def test_handles_edge_case_rows_without_shuffle(spark):
    two_notices = "Released under the MIT License. All rights reserved. "
    rows = [
        (1, None),
        (2, ""),
        (None, two_notices),
        (3, two_notices * 300),
        (3, two_notices * 300),
        (4, f"{corpus.long_text(0)} é {two_notices}"),
    ]
    result = scan_licenses(corpus.with_colliding_columns(corpus.documents(spark, rows)))
    assert "Exchange" not in corpus.physical_plan(result)
    result_rows = result.collect()
    assert [len(row.notices) for row in result_rows] == [0, 0, 2, 600, 600, 2]
    assert result_rows[-1].licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    corpus.assert_colliding_columns_preserved(result_rows)


def test_custom_templates_require_cue_keyword(spark):
    templates = [("House", "For reading in the library only")]
    assert scan_texts(
        spark,
        ["for reading in the library only"],
        templates=templates,
        cues=["library"],
    )[0].licenses
    with pytest.raises(ValueError, match="No cue"):
        scan_texts(spark, [], templates=templates)


def test_empty_table(spark):
    assert scan_texts(spark, []) == []


def test_job_matches_substring_search(spark, corpus_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
    }
    phrases |= {
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        row["doc_id"]: [
            name for name, phrase in phrases.items() if phrase in row["text"]
        ]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    assert {
        row.doc_id: row.licenses
        for row in jobs.license_scan(spark, corpus_dir).collect()
    } == expected
