"""Grouping documents whose word shingles have a high Jaccard similarity, exactly, by parity sketches.

1. Screen. Each set names just enough blocks of its sketch to be sure of meeting every partner. Sets that share none
   are alone. Equal sets are represented by one of them.
2. Join. The others count all their blocks and keep the rarest, so that common passages make no candidates.
3. Verify. A set is first compared with the most typical set of each of its blocks, which settles a crowd of near
   copies in linear time. What is still apart after that is compared in tiles of bounded size.

A pair is skipped only when it is already known to be connected, and no task emits more links than it has sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityshade.llm.components import find_connected_components
from cityshade.llm.documents import ROW_KEY, limit_arrow_batch_size, select_keyed_texts
from cityshade.llm.parity import (
    Sets,
    max_symmetric_difference,
    bit_sketches,
    block_sketches,
)
from cityshade.llm.skew import salted_join, assign_tiles, with_group_totals
from cityshade.llm.staging import Materialiser, materialise, scratch
from cityshade.llm.words import iter_chunks, to_list_array
from cityshade.operators.components import relabel_nodes

# About the most shingles on either side of a tile, at 8 bytes each.
TILE_SHINGLES = 200_000

# Against a single leader, further tiles copy only that one set, so they can be this many times smaller.
LEADER_TILE_DIVISOR = 10


def find_similarity_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`, the lowest id that links lead to.

    A document's set is its distinct runs of `width` words, with A-Z in lower case; a shorter text is one run. Two
    documents link if their sets' Jaccard similarity is `threshold` or more.

    A null or blank text has an empty set, which links with nothing. Rows with one id are one document, and the
    largest of their sets stands for it. Rows without an id are left out. An empty table gives an empty one.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_keyed_texts(documents)
    with scratch(documents.sparkSession) as store:
        screened = _prefilter_documents(texts, width, ratio, store)
        suspects = screened.where("is_suspect AND doc_id = representative").select(
            *ROW_KEY
        )
        # After a merge join, dropping repeated rows needs no shuffle of its own.
        reopened = texts.join(suspects.hint("merge"), ROW_KEY, "semi").dropDuplicates(
            ROW_KEY
        )
        sets = store(
            reopened.mapInArrow(
                partial(_compute_shingle_sets, width=width),
                "doc_id bigint, shingles array<bigint>",
            )
        )
        components = find_connected_components(
            _find_verified_edges(
                _build_prefix_postings(sets, ratio, store), sets, ratio, store
            ),
            store,
        )
        grouped = screened.select(
            "doc_id", "n_shingles", F.col("representative").alias("component_id")
        )
        return materialise(relabel_nodes(grouped, "component_id", components, "doc_id"))


def remove_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the lowest id of each of the `similarity_groups`, and rows without an id."""
    groups = find_similarity_groups(documents, width, threshold)
    # As a table of its own, its size is known before the texts are shuffled, which a small one makes unnecessary.
    surplus = materialise(groups.where("doc_id <> component_id").select("doc_id"))
    return documents.join(surplus, documents["doc_id"] == surplus["doc_id"], "anti")


def _prefilter_documents(
    texts: DataFrame, width: int, threshold: Fraction, store: Materialiser
) -> DataFrame:
    """Each document's set size, the lowest document with the same set, and whether it shares any needed block."""
    schema = "doc_id bigint, revision int, n_shingles bigint, digest binary, keys array<bigint>"
    # The keys of all documents are the largest table of the join, so they are given up as soon as possible.
    with scratch(texts.sparkSession) as briefly:
        sketched = briefly(
            texts.mapInArrow(
                partial(_compute_needed_block_keys, width=width, threshold=threshold),
                schema,
            )
        )
        blocks = sketched.select("doc_id", F.explode("keys").alias("key")).groupBy(
            "key"
        )
        private = blocks.agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        ).where("holders = 1")
        largest = F.max(F.struct("n_shingles", "revision", "digest")).alias("set")
        own = (
            sketched.withColumn("keys", F.size("keys"))
            .groupBy("doc_id")
            .agg(largest, F.sum("keys").alias("keys"))
        )
        tallied = own.join(private.groupBy("doc_id").count(), "doc_id", "left")
        judged = briefly(
            tallied.selectExpr(
                "doc_id", "set.*", "keys > coalesce(count, 0) AS is_suspect"
            )
        )
        copies = with_group_totals(
            judged, "digest", ["doc_id"], briefly, "true", lowest=F.min("doc_id")
        )
        representative = "if(n_shingles = 0, doc_id, lowest) AS representative"
        return store(
            copies.selectExpr(*ROW_KEY, "n_shingles", "is_suspect", representative)
        )


def _build_prefix_postings(
    sets: DataFrame, threshold: Fraction, store: Materialiser
) -> DataFrame:
    """A row for each `key` among a set's rarest needed blocks that some other set has too.

    A set's `standing` is how widely its blocks are shared, and then its id.
    """
    schema = "doc_id bigint, weight bigint, band bigint, spare bigint, key bigint"
    blocks = store(
        sets.mapInArrow(partial(_compute_all_block_keys, threshold=threshold), schema)
    )
    shared = with_group_totals(
        blocks, "key", ["doc_id"], store, "population > 1"
    ).repartition("doc_id")
    commonest = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("population"), "key"
    )
    typicality = F.sum("population").over(Window.partitionBy("doc_id")) / F.col(
        "weight"
    )
    ranked = shared.withColumn("rank", F.row_number().over(commonest)).withColumn(
        "typicality", typicality
    )
    standing = F.struct("typicality", "doc_id").alias("standing")
    return store(
        ranked.where("rank > spare").select("key", "doc_id", "weight", standing)
    )


def _find_verified_edges(
    postings: DataFrame, sets: DataFrame, threshold: Fraction, store: Materialiser
) -> DataFrame:
    """Enough verified links (`a`, `b`) to connect all that the pairs sharing a key would connect."""
    head = F.max(F.struct("standing", "weight"))
    led = with_group_totals(
        postings, "key", ["doc_id"], store, "population > 1", head=head
    )
    followers = store(
        led.withColumn("leader", F.col("head.standing.doc_id")).where(
            "doc_id <> leader"
        )
    )
    roles = followers.selectExpr(
        "head.standing AS host",
        "stack(2, true, leader, head.weight, false, doc_id, weight) AS (is_resident, doc_id, weight)",
    )
    roles = store(roles.distinct().withColumn("label", F.col("doc_id")))
    stars = _compared(
        roles, sets, threshold, TILE_SHINGLES // LEADER_TILE_DIVISOR, store
    )

    # Sets with one label are connected: it is the highest-standing leader that they link to.
    labels = stars.groupBy(F.col("a").alias("doc_id")).agg(
        F.max("host")["doc_id"].alias("label")
    )
    labelled = followers.where("population > 2").join(labels, "doc_id", "left")
    labelled = store(
        labelled.select(
            "key",
            "doc_id",
            "weight",
            "leader",
            F.coalesce("label", "doc_id").alias("label"),
        )
    )
    is_open = F.min("label") != F.max("label")
    unsettled = with_group_totals(
        labelled, "key", ["doc_id"], store, "is_open", is_open=is_open
    )
    bridges = _compared(
        _assign_comparison_groups(unsettled, store),
        sets,
        threshold,
        TILE_SHINGLES,
        store,
    )
    return stars.select("a", "b").union(bridges.select("a", "b"))


def _assign_comparison_groups(postings: DataFrame, store: Materialiser) -> DataFrame:
    """House each set at its most crowded key, and send it to each home that it shares a key with.

    So two sets meet once, however many keys they share. The followers of that key's leader share one home, which sets
    of that label need not visit. Visits go from the lesser crowd to the greater.
    """
    follows = (F.col("label") == F.col("leader")).alias("follows")
    top = F.max(F.struct("population", "key", "leader", follows)).over(
        Window.partitionBy("doc_id")
    )
    home = "struct(int(log2(top.population)) AS crowd, top.follows, if(top.follows, top.leader, top.key) AS name)"
    placed = postings.withColumn("top", top).withColumn("home", F.expr(home))
    housed = store(
        placed.withColumn(
            "route", F.expr("struct(home, top.key AS top_key, key)")
        ).drop("top")
    )
    met = salted_join(
        housed, store(_build_group_routes(housed)), "route", F.col("count"), ["doc_id"]
    )
    abroad = met.where("NOT (host.follows AND host.name = label)")
    own = "doc_id", "weight", "label"
    at_home = housed.where("NOT home.follows").selectExpr("home", "false", *own)
    visitors = abroad.selectExpr("host", "false AS is_resident", *own).union(at_home)
    return store(visitors.union(housed.selectExpr("home", "true", *own)).distinct())


def _build_group_routes(housed: DataFrame) -> DataFrame:
    """The greater homes that a key leads the sets of a home to, unless their most crowded key leads there already."""
    hosts = housed.select("key", "population", F.col("home").alias("host")).distinct()
    routes = housed.groupBy("route").count().select("*", "route.*")
    onward = salted_join(routes, hosts, "key", F.col("population"), ["route"]).where(
        "home < host"
    )
    known = hosts.selectExpr("key AS known_key", "host AS known_host")
    is_detour = F.expr("known_key = top_key AND known_host = host AND key <> top_key")
    return onward.join(known, is_detour, "anti").select("route", "host", "count")


def _compared(
    roles: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
    store: Materialiser,
) -> DataFrame:
    """Links from the visitors `a` to the residents `b` of each `host`."""

    def compare(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(
            tile.sort_by("doc_id").combine_chunks().to_batches()[0], threshold
        )

    tiles = (
        assign_tiles(roles, "host", "doc_id", store, tile_shingles)
        .join(sets, "doc_id")
        .groupBy("host", "tile")
    )
    return store(
        tiles.applyInArrow(
            compare, roles.selectExpr("host", "doc_id AS a", "doc_id AS b").schema
        )
    )


def _find_tile_edges(tile: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    sets = Sets.of_lists(tile["shingles"])
    shingles = np.split(sets.members, sets.firsts[1:])
    sizes = sets.sizes
    # With 32 bits for each member that may differ, few differences cancel and the bound is tight.
    sketches = bit_sketches(
        sets, int(max_symmetric_difference(sizes.min(), threshold)) // 2 + 1
    )
    is_resident = tile["is_resident"].to_numpy(zero_copy_only=False)
    residents = np.flatnonzero(is_resident)
    labels = tile["label"].to_numpy().copy()
    links = []

    def is_similar(difference: np.ndarray, total: np.ndarray) -> np.ndarray:
        return threshold.denominator * (total - difference) >= threshold.numerator * (
            total + difference
        )

    for visitor in np.flatnonzero(~is_resident):
        strangers = residents[labels[residents] != labels[visitor]]
        distances = np.bitwise_count(sketches[strangers] ^ sketches[visitor]).sum(
            axis=1, dtype=np.int64
        )
        candidates = strangers[is_similar(distances, sizes[strangers] + sizes[visitor])]
        while len(candidates):
            resident = candidates[0]
            candidates = candidates[1:]
            difference = len(
                np.setxor1d(shingles[visitor], shingles[resident], assume_unique=True)
            )
            if is_similar(difference, sizes[visitor] + sizes[resident]):
                links.append((visitor, resident))
                labels[labels == labels[visitor]] = labels[resident]
                candidates = candidates[labels[candidates] != labels[resident]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "host": tile["host"].take(a),
            "a": tile["doc_id"].take(a),
            "b": tile["doc_id"].take(b),
        }
    )


def _compute_needed_block_keys(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = Sets.of_shingles(chunk["text"], width)
        owners = keys = np.empty(0, np.int64)
        for band in block_sketches(sets, threshold, only_needed=True):
            owners = np.append(owners, np.repeat(band.owners, band.counts))
            keys = np.append(keys, band.keys)
        lists = to_list_array(
            keys[np.argsort(owners, kind="stable")],
            np.bincount(owners, minlength=len(chunk)),
        )
        found = {"n_shingles": sets.sizes, "digest": sets.digests(), "keys": lists}
        yield pa.record_batch({name: chunk[name] for name in ROW_KEY} | found)


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = Sets.of_shingles(chunk["text"], width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shingles": to_list_array(sets.members.view(np.int64), sets.sizes),
            }
        )


def _compute_all_block_keys(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = Sets.of_lists(batch["shingles"])
        for band in block_sketches(sets, threshold, only_needed=False):
            per_set = {
                "doc_id": batch["doc_id"].to_numpy()[band.owners],
                "weight": sets.sizes[band.owners],
                "band": band.bands,
                "spare": band.counts - band.needed,
            }
            per_key = {
                name: np.repeat(values, band.counts) for name, values in per_set.items()
            }
            yield pa.record_batch(per_key | {"key": band.keys})
