"""Test physical plans for column pruning, shuffles and data transfer out of the JVM."""

import re

import pytest
from pyspark.sql import functions as F

from cityshade import workspace
from cityshade.cli import find_jobs
from cityshade.jobs.ingest import read_downloads
from cityshade.operators import lookup, overlay
from cityshade.operators.containment import find_points_near_outlines
from cityshade.operators.outlines import parse_outlines
from cityshade.plans import green_area, indicators, ingest
from tests.sample_city import rectangle


@pytest.fixture(autouse=True)
def as_for_large_tables(monkeypatch):
    """Disable small-table repartitioning so these tests see the plans used for large tables."""
    monkeypatch.setattr(workspace, "BYTES_PER_CORE", 0)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, sample):
    return lambda name: spark.read.parquet(f"{sample.folder}/{name}.parquet")


@pytest.fixture
def lookups(monkeypatch):
    """Capture the lookup tables materialized during a test."""
    tables = []

    def materialize_spy(df):
        tables.append(workspace.materialize(df))
        return tables[-1]

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    return tables


def make_plot(spark, width, height):
    coordinates = F.lit(str([rectangle(0, 0, width, height)]))
    return parse_outlines(
        spark.range(1).toDF("shape").withColumn("geom_coordinates", coordinates)
    )


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+\(\w*)", plan)


def test_tree_density_reads_one_column_and_shuffles_only_partial_counts(table, plan_of):
    plan = plan_of(
        indicators.tree_density(table("raw_trees"), table("raw_arrondissements"))
    )
    assert "ReadSchema: struct<arrondissement:string>" in plan
    assert find_shuffles(plan) == ["hashpartitioning(arrondissement"] * 2
    assert re.findall(r"\bExchange .*\n.*(partial_\w+)", plan) == [
        "partial_sum",
        "partial_count",
    ]


def test_green_area_parses_coordinates_once(table, plan_of):
    plan = plan_of(indicators.green_space_area(table("raw_green_spaces")))
    assert (
        "ReadSchema: struct<adresse_codepostal:string,geom_coordinates:string>" in plan
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_locate_trees_shuffles_once(spark, sample, plan_of):
    assert find_shuffles(
        plan_of(find_jobs()["locate_trees"](spark, sample.folder))
    ) == ["hashpartitioning(idbase"]


def test_large_radius_indexes_and_shuffles_small_outline_once(
    spark, plan_of, large_lookups, lookups
):
    points_df = spark.range(50).selectExpr("id * 100D AS x", "0D AS y", "1 AS amount")
    plan = plan_of(
        find_points_near_outlines(make_plot(spark, 5, 5), points_df, 256.0, 300.0).links
    )
    assert [df.count() for df in lookups if "rings" in df.columns] == [1]
    assert find_shuffles(plan).count("hashpartitioning(_lookup_block") == 1


def test_point_aggregation_shuffles_once_and_adjacent_tiles_share_edges(
    spark, plan_of, large_lookups, lookups
):
    points_df = spark.range(50).selectExpr("id * 100D AS x", "0D AS y", "1 AS amount")
    plan = plan_of(
        find_points_near_outlines(
            make_plot(spark, 64 * 16, 1), points_df, 64.0, may_repeat=True
        ).amounts
    )
    assert (
        "Window" not in plan
        and len(re.findall(r"Exchange hashpartitioning\(block.*_salt", plan)) == 1
    )
    assert sum(df.count() for df in lookups if "rings" in df.columns) <= 10


def test_overlaps_shuffle_pieces_and_records_once_without_shuffling_outlines(
    table, plan_of, many_tasks, monkeypatch
):
    def get_executed_shuffles(df):
        df.collect()
        return find_shuffles(
            plan_of(df)
            .partition("== Initial Plan ==")[0]
            .replace(", Exchange", ", reused")
        )

    overlay_inputs = []
    monkeypatch.setattr(
        green_area,
        "shared_areas",
        lambda df: overlay_inputs.append(df) or overlay.shared_areas(df),
    )
    shuffles = get_executed_shuffles(
        green_area.find_overlaps(table("raw_green_spaces"))
    )
    assert shuffles.count("hashpartitioning(tile") == 1
    # Three shuffles by shape: one to sum the pairs, one to partition them by their first shape, and one for the records.
    assert shuffles.count("hashpartitioning(shape") == 3
    # Flags are deduplicated, then shuffled to match the outlines' partitioning. The outlines are not shuffled.
    assert get_executed_shuffles(overlay_inputs[0]).count("hashpartitioning(shape") == 2


@pytest.mark.parametrize("name", ["tree_audit_sample", "largest_green_spaces"])
def test_top_n_applies_partial_limit_before_district_shuffle(
    spark, sample, plan_of, name
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(find_jobs()[name](spark, sample.folder))
    )


def test_ingest_reads_and_parses_each_body_and_line_once(
    spark, sample, plan_of, large_lookups, monkeypatch
):
    staged = {}

    def stage_spy(df):
        staged["pages" if "page_id" in df.columns else "lines"] = df
        return workspace.stage(df)

    monkeypatch.setattr(ingest, "stage", stage_spy)
    parsed = ingest.parse_downloads(read_downloads(spark, sample.folder))
    pages_plan = plan_of(staged["pages"])
    lines_plan = plan_of(staged["lines"])
    assert (
        not find_shuffles(pages_plan)
        and sum("from_json" in line for line in pages_plan.splitlines()) == 1
    )
    assert (
        len(re.findall("ReadSchema.*line_text", lines_plan))
        == sum("split(" in line for line in lines_plan.splitlines())
        == 1
    )
    runs_df = ingest.assess_runs(parsed)
    downstream_dfs = (
        runs_df,
        ingest.read_runs(parsed, runs_df.select("run_id", "source")),
        ingest.get_quarantined_lines(parsed, runs_df),
    )
    assert not [
        path
        for df in downstream_dfs
        for path in df.inputFiles()
        if re.search("record_pages|export_lines", path)
    ]
