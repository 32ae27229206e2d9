import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cityshade.llm import jaccard_join, jobs
from cityshade.llm.components import find_connected_components
from cityshade.llm.jaccard_join import remove_near_duplicates, find_similarity_groups
from cityshade.llm.parity import Sets, bit_sketches, block_sketches
from cityshade.llm.staging import scratch
from tests.llm import corpus


def shingles(text, width):
    words = corpus.split_words(corpus.ascii_lower(text or ""))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def is_linked(left, right, percent):
    sizes = sorted([len(left), len(right)])
    return 100 * sizes[0] >= percent * sizes[1] > 0 and 100 * len(
        left & right
    ) >= percent * len(left | right)


def brute_force(rows, width, percent):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if labels[left] != labels[right] and is_linked(
            shingle_sets[left], shingle_sets[right], percent
        ):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def make_near_duplicates(rng):
    """Generate text variants on both sides of the similarity thresholds and size band boundaries.

    Also includes a chain of cumulative edits and texts that share a passage.
    """
    texts = []
    for length in (6, 12, 20, 33, 66, 130, 260):
        base = corpus.prose(rng, length)
        texts += [
            corpus.apply_random_edits(rng, base, rng.randint(0, 1 + length // 40))
            for _ in range(25)
        ]
        texts += [
            base[:-num_trimmed]
            for num_trimmed in range(1, length // 3, 1 + length // 30)
        ]
    edited_words = corpus.prose(rng, 150)
    shared_passage = corpus.prose(rng, 100)
    for _ in range(30):
        edited_words = corpus.apply_random_edits(rng, edited_words, 2)
        texts += [edited_words, shared_passage + corpus.prose(rng, rng.randint(3, 40))]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_sketches_have_no_false_negatives_and_lower_bound_symmetric_difference(percent):
    texts = make_near_duplicates(random.Random(percent))
    shingle_sets = Sets.of_shingles(pa.array(texts), 3)
    expected = [shingles(text, 3) for text in texts]
    keys = defaultdict(set)
    for band in block_sketches(shingle_sets, Fraction(percent, 100), only_needed=True):
        for doc_index, key in zip(np.repeat(band.owners, band.counts), band.keys):
            keys[doc_index].add(key)
    bits = bit_sketches(shingle_sets, 4)
    for left, right in combinations(range(len(texts)), 2):
        if expected[left] != expected[right] and is_linked(
            expected[left], expected[right], percent
        ):
            assert keys[left] & keys[right]
            assert np.bitwise_count(bits[left] ^ bits[right]).sum() <= len(
                expected[left] ^ expected[right]
            )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_edge_cases_and_large_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 600)
    rng = random.Random(width)
    long_doc = corpus.long_text(1, 12_000)
    threshold_words = [f"t{i}" for i in range(100 + width - 1)]
    texts = make_near_duplicates(rng) + [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "a b",
        "a  B",
        "É",
        "é",
        long_doc,
        f"{long_doc} more",
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[100 - percent :]),
        "again " * 99,
        "again " * 9,
    ]
    rows = list(zip(rng.sample(range(-500, 10**12), len(texts)), texts))
    rows = [
        (rows[60][0], "an earlier and shorter text"),
        *rows,
        rows[70],
        (None, texts[80]),
    ]
    result = find_similarity_groups(
        corpus.with_colliding_columns(corpus.documents(spark, rows)),
        width,
        percent / 100,
    )
    assert sorted(map(tuple, result.collect())) == brute_force(rows, width, percent)


def test_deduplicates_large_cluster_with_linear_work(spark, monkeypatch):
    rng = random.Random(5)
    row_counts = []
    original_compare = jaccard_join._compared

    def compare_spy(roles_df, *args):
        row_counts.append(roles_df.count())
        return original_compare(roles_df, *args)

    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    base = corpus.prose(rng, 200)
    rows = [
        (doc_id, " ".join(corpus.apply_random_edits(rng, base, 1)))
        for doc_id in range(1000)
    ]
    rows += [(2000, corpus.long_text(6, 200)), (None, rows[0][1])]
    deduplicated = remove_near_duplicates(
        corpus.with_colliding_columns(corpus.documents(spark, rows))
    ).collect()
    assert {row.doc_id for row in deduplicated} == {0, 2000, None} and sum(
        row_counts
    ) < 10 * len(rows)
    corpus.assert_colliding_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert remove_near_duplicates(corpus.documents(spark, [])).collect() == []


def test_connected_components_of_randomly_ordered_chain(spark):
    nodes = random.Random(0).sample(range(100, 140), 40)
    edges_df = spark.createDataFrame([*pairwise(nodes), (7, 3)], "a bigint, b bigint")
    with scratch(spark) as store:
        labels = dict(find_connected_components(edges_df, store).table.collect())
    assert labels == {7: 3} | dict.fromkeys(range(101, 140), 100)


def test_job_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    result = sorted(map(tuple, jobs.near_duplicate_groups(spark, corpus_dir).collect()))
    assert result == brute_force(zip(table["doc_id"], table["text"]), 3, 90)
