import random
import re
import string
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cityshade.llm import jobs
from cityshade.llm.line_dedup import build_keep_bitmaps, remove_repeated_lines
from tests.llm import corpus

FOOTER = "Subscribe to our weekly letter"


def brute_force(rows):
    def normalise(line):
        return corpus.ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= 20:
                doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_matches_brute_force_with_edge_cases_and_skewed_line(spark, as_if_large):
    rng = random.Random(0)
    pool = [f"line number {i} of the shared pool" for i in range(300)]
    rows = [
        (doc_id, "\n".join([*rng.sample(pool, 3), FOOTER, "short"]))
        for doc_id in range(300)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, "\n\n"),
        (None, FOOTER),
        (-5, f"\t {FOOTER.upper()}\x0b\r\n\xa0{FOOTER}"),
    ]
    rows += [
        (999, f"{FOOTER}\nbetween\n{FOOTER}"),
        (500, "\n".join(rng.choices([FOOTER, "short"], k=50_000))),
    ]
    rows += [(600, "one document delivered three times")] * 3 + [
        (601, f"{FOOTER}\nfirst"),
        (601, f"second\n{FOOTER}"),
    ]
    rows += [
        (700 + i, f"{'é' * 19}\n{'😀' * 20}\n{letter * 20}")
        for i, letter in enumerate("ÉÉé")
    ]
    documents = corpus.with_colliding_columns(corpus.documents(spark, rows)).withColumn(
        "n_lines", F.lit("replaced")
    )
    result = remove_repeated_lines(documents).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    ) == Counter(brute_force(rows))
    corpus.assert_colliding_columns_preserved(result)


def test_bitmaps_are_run_length_encoded_with_one_range_shuffle_and_no_python_udfs(
    spark, written_plans
):
    rows = [(1, f"a\n{FOOTER}\n{FOOTER}\nb\n{FOOTER}"), (2, FOOTER), (3, FOOTER)]
    bitmaps = build_keep_bitmaps(corpus.documents(spark, rows))
    assert {row.doc_id: row.flips for row in bitmaps.collect()} == {
        1: [1, 3, 4, 5],
        2: [0, 1],
    }
    assert re.findall(r"Exchange (\w+)partitioning", written_plans[-1]) == [
        "hash",
        "range",
    ]
    assert not re.search("Python|InArrow|Pandas", "".join(written_plans))


def test_empty_table(spark):
    assert remove_repeated_lines(corpus.documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    result = sorted(map(tuple, jobs.line_dedup(spark, corpus_dir).collect()))
    assert result == sorted(corpus.duckdb_rows(corpus_dir, jobs.LINE_DEDUP_SQL))
