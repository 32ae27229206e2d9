import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cityshade.llm.staging import materialise, scratch
from cityshade.workspace import glob_paths, get_shared_folder
from tests.llm import corpus

# IDs of the synthetic documents injected by the `planted` fixture.
JUNK, ORIGINAL, NEAR_COPY, LEAK, CLEAN, *FOOTED = range(10**6, 10**6 + 8)
FOOTER = "Thened ofthest the haing, and reble of erest."


@pytest.fixture
def planted(corpus_dir, tmp_path):
    """Copy the corpus tables, adding synthetic documents made by reversing the word order of high-quality ones."""
    tables = {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    source_texts = [
        row["text"]
        for row in tables["documents"].to_pylist()
        if row["doc_id"] in high_quality_ids
    ]
    prose = [
        " ".join(reversed(text.split(" ")))
        for text in dict.fromkeys(source_texts)
        if len(text) > 3000
    ]
    texts = {
        JUNK: "!! ".join(prose[0].upper().split()),
        ORIGINAL: prose[1],
        NEAR_COPY: f"Erest {prose[1]}",
    }
    texts |= {LEAK: f"{prose[2]} {tables['benchmark']['text'][0]}", CLEAN: prose[3]}
    texts |= {doc_id: f"{text}\n{FOOTER}" for doc_id, text in zip(FOOTED, prose[4:])}
    rows = [
        {"doc_id": doc_id, "text": text, "source": "src0", "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    rows += [{"doc_id": -1}, {"doc_id": -2, "text": ""}, {"text": prose[8]}]
    tables["documents"] = pa.Table.from_pylist(
        tables["documents"].to_pylist() + rows, tables["documents"].schema
    )
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, planted):
    docs = corpus.with_colliding_columns(
        spark.read.parquet(f"{planted}/documents.parquet")
    )
    expected_dtypes = docs.dtypes
    expected_ids = {JUNK, ORIGINAL, NEAR_COPY, LEAK, CLEAN, *FOOTED}
    for (_, stage), removed_id in zip(
        corpus_pipeline.STAGES, [JUNK, None, NEAR_COPY, LEAK]
    ):
        docs = materialise(stage(spark, docs, planted))
        rows = {row.doc_id: row for row in docs.where(f"doc_id >= {JUNK}").collect()}
        expected_ids.discard(removed_id)
        assert set(rows) == expected_ids and docs.dtypes == expected_dtypes
    assert [FOOTER in rows[doc_id].text for doc_id in FOOTED] == [False, False, True]
    assert all(row.n_chars == len(row.text) for row in rows.values())
    corpus.assert_colliding_columns_preserved(rows.values())


def test_line_dedup_stage_drops_only_documents_it_empties(spark):
    rows = [
        (1, f"{FOOTER}\n ", 0),
        (2, f"{FOOTER}\nown", 0),
        (3, FOOTER, 0),
        (4, None, None),
        (5, "", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert sorted(map(tuple, cleaned.collect())) == [(2, "own", 3), *rows[2:]]


def test_run_on_empty_tables_leaves_no_scratch_folder(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
    ]
    assert glob_paths(spark, f"{get_shared_folder(spark)}/scratch-*") == []


def test_materialised_tables_remain_readable_after_scratch_cleanup(spark):
    with scratch(spark) as store:
        materialised = materialise(store(spark.range(5)).groupBy().count())
    assert materialised.first()[0] == 5 and all(
        path.startswith("file:") for path in materialised.inputFiles()
    )
