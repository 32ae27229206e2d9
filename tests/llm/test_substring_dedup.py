import random
from collections import Counter

import numpy as np
import pytest

from cityshade.llm import jobs, recompression
from cityshade.llm.recompression import NO_ANCHOR, window_anchors
from cityshade.llm.substring_dedup import remove_repeated_passages
from cityshade.llm.words import mix64
from tests.llm import corpus


def brute_force(rows, window):
    def hash_windows(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                hash(tuple(words[i : i + window]))
                for i in range(len(words) - window + 1)
            ]
        )

    tokenised = [(doc_id, corpus.split_words(text)) for doc_id, text in rows]
    counts = Counter(
        window_hash
        for doc_id, words in tokenised
        for window_hash in hash_windows(doc_id, words)
    )
    for doc_id, words in tokenised:
        starts = [
            start
            for start, window_hash in enumerate(hash_windows(doc_id, words))
            if counts[window_hash] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


@pytest.mark.parametrize("window", [1, 4, 12, 35])
@pytest.mark.parametrize("vocabulary", [2, 3, 1000])
def test_identical_windows_get_same_anchor_regardless_of_context(window, vocabulary):
    rng = random.Random(window)
    words = [rng.randrange(vocabulary) for _ in range(300)]
    for _ in range(600):
        start = rng.randrange(len(words))
        words += words[start : start + rng.choice([1, 2, 3, 40, 70])] * rng.randint(
            1, 4
        ) + [rng.randrange(vocabulary)]
    anchor_ids, positions = window_anchors(
        mix64(np.array(words, np.uint64) + 1), window
    )
    anchor_by_window = {}
    for start in range(len(words) - window + 1):
        anchor = (
            None
            if anchor_ids[start] == NO_ANCHOR
            else (anchor_ids[start], positions[start] - start)
        )
        assert (
            anchor_by_window.setdefault(tuple(words[start : start + window]), anchor)
            == anchor
        )


def test_anchors_are_sparse_and_independent_of_segment_size(monkeypatch):
    words = mix64(np.arange(20_000, dtype=np.uint64))
    baseline_anchors = window_anchors(words, 35)[0][:-34]
    monkeypatch.setattr(recompression, "WINDOWS_PER_SEGMENT", 999)
    assert np.array_equal(window_anchors(words, 35)[0][:-34], baseline_anchors)
    assert len(set(baseline_anchors.tolist())) < len(words) / 10


@pytest.mark.parametrize("window", [3, 35])
def test_edge_case_rows_match_brute_force(spark, as_if_large, window):
    rng = random.Random(1)
    passage = corpus.prose(rng, 60)
    base = corpus.prose(rng, 400)
    texts = [
        corpus.prose(rng, 40) + passage[: rng.randint(30, 60)] + corpus.prose(rng, 9)
        for _ in range(40)
    ]
    texts += [
        corpus.apply_random_edits(rng, base, n_edits) for n_edits in (0, 0, 1, 5, 20)
    ]
    for length in (34, 35, 36):
        shared = corpus.prose(rng, length)
        texts += [
            shared,
            corpus.prose(rng, 50) + shared + corpus.prose(rng, 50),
            [f"same{length}"] * length,
        ]
    texts += [
        corpus.prose(rng, period) * (80 // period) for period in (2, 3, 7, 20, 40)
    ]
    texts += [
        corpus.prose(rng, 300, vocabulary=2),
        [word.upper() for word in passage],
        ["é" * 50, "\xa0"] * 30,
    ]
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t\r"]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (None, " ".join(passage)),
        (-4, f"{corpus.long_text(2)} {rows[0][1]}"),
    ]
    rows += [(-5, corpus.long_text(3, 50))] * 2 + [
        (-6, corpus.long_text(4, 90)),
        (-6, " ".join(passage)),
    ]
    result = remove_repeated_passages(
        corpus.with_colliding_columns(corpus.documents(spark, rows)), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in result
    )
    assert actual == Counter(brute_force(rows, window))
    assert all(
        row.n_removed == sum(span.stop - span.start for span in row.removed_spans)
        for row in result
    )
    corpus.assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, "")], [(1, "only three words")]])
def test_input_shorter_than_window_is_unchanged(spark, rows):
    result = remove_repeated_passages(corpus.documents(spark, rows)).collect()
    assert [(row.doc_id, row.text) for row in result] == rows


def test_job_matches_reference_sql(spark, corpus_dir):
    result = sorted(map(tuple, jobs.substring_dedup(spark, corpus_dir).collect()))
    assert result == sorted(corpus.duckdb_rows(corpus_dir, jobs.SUBSTRING_DEDUP_SQL))
