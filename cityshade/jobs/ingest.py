"""Ingest stage: load landed pages and exports into raw tables. Malformed export lines go to a quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.functions.json_text import number_count
from cityshade.plans import flatten, ingest, revisions
from cityshade.plans.ingest import Downloads
from cityshade.schemas import DATASET_FIELDS, quoted
from cityshade.sinks.datasets import (
    MAX_COLUMNS,
    collect_dataset_schemas,
    write_dataset_tables,
)
from cityshade.sinks.versioned import VersionedTable, replace_table
from cityshade.sinks.warehouse import Warehouse
from cityshade.sources.tables import read_table, read_tables
from cityshade.workspace import run_concurrently, materialize, resolve_output_folder

_TREE_SUMMARY_COLUMNS = ("arrondissement", "genre", "circonferenceencm", "hauteurenm")


def read_downloads(spark: SparkSession, data_dir: str) -> Downloads:
    """Read the landed fetch runs, record pages and export lines."""
    return Downloads(
        *read_tables(spark, data_dir, "fetch_runs", "record_pages", "export_lines")
    )


def raw_table(spark: SparkSession, output_dir: str, dataset: str) -> VersionedTable:
    """Return the versioned raw table that a dataset is ingested into."""
    return VersionedTable(spark, f"{output_dir}/raw/raw_{dataset}")


def complete_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run has complete pages or must fall back to its export. Does not modify any table."""
    return ingest.assess_runs(
        ingest.parse_downloads(read_downloads(spark, data_dir))
    ).drop("started_at")


def ingest_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Overwrite the five raw tables with the records from each feed's current run, and report on every run.

    Every record field is flattened to a dot-separated column. Fails on more than `most_columns` undeclared columns.
    """
    downloads = read_downloads(spark, data_dir)
    return _ingest(
        spark,
        downloads,
        resolve_output_folder(spark, output_dir),
        list(DATASET_FIELDS),
        most_columns,
    )


def ingest_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Overwrite the raw tree table from each tree feed's current run, and return its main columns."""
    fields = (
        "idbase",
        "arrondissement",
        "adresse",
        "genre",
        "circonferenceencm",
        "hauteurenm",
        "lon",
        "lat",
    )
    return _ingest_dataset(spark, data_dir, output_dir, "trees", fields, most_columns)


def ingest_green_spaces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Overwrite the raw green-space table, preserving arbitrarily nested coordinates, and return its main columns."""
    fields = (
        "nsq_espace_vert",
        "nom_ev",
        "adresse_codepostal",
        "geom_type",
        "geom_coordinates",
    )
    spaces = _ingest_dataset(
        spark, data_dir, output_dir, "green_spaces", fields, most_columns
    )
    return spaces.withColumn("number_count", number_count(F.col("geom_coordinates")))


def record_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records in the landed pages, excluding failed attempts and duplicate pages."""
    return ingest.build_record_overview(read_table(spark, data_dir, "record_pages"))


def flatten_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Flatten paginated records of unknown schema into one table per dataset, and list the columns found.

    Fails if the total column count across all datasets exceeds `most_columns`.
    """
    flattened = flatten.flatten_paged_records(
        read_table(spark, data_dir, "record_pages")
    )
    report = materialize(flatten.build_column_report(flattened))
    warehouse = Warehouse(spark, f"{resolve_output_folder(spark, output_dir)}/flat")
    write_dataset_tables(
        warehouse,
        flatten.entries_to_field_map(flattened),
        collect_dataset_schemas(report, most_columns),
    )
    return report


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the record ranges missing from each download, so that only those are refetched."""
    return ingest.find_missing_ranges(
        *read_tables(spark, data_dir, "fetch_runs", "record_pages")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the paginated tree records with the stored tree rows by column name, keeping duplicates."""
    trees = revisions.union_saved_and_paged_trees(
        *read_tables(spark, data_dir, "raw_trees", "record_pages")
    )
    return trees.select(
        "origin", "recordid", "record_timestamp", "idbase", *_TREE_SUMMARY_COLUMNS
    )


def upsert_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each tree's latest paginated record into the stored trees, and report the merge action per tree."""
    merged = revisions.merged_trees(
        *read_tables(spark, data_dir, "raw_trees", "record_pages")
    )
    stored = replace_table(
        merged, f"{resolve_output_folder(spark, output_dir)}/merged_trees"
    )
    return stored.select("idbase", "action", *_TREE_SUMMARY_COLUMNS)


def tree_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trees added, removed or changed between consecutive snapshots of a tree feed."""
    return revisions.diff_tree_snapshots(read_downloads(spark, data_dir))


def _ingest(
    spark: SparkSession,
    downloads: Downloads,
    output_dir: str,
    datasets: Sequence[str],
    most_columns: int,
) -> DataFrame:
    parsed = ingest.parse_downloads(downloads)
    runs = ingest.with_current_flag(ingest.assess_runs(parsed))
    current_runs = runs.where(F.col("is_current") & F.col("datasetid").isin(*datasets))

    def write_raw_tables() -> None:
        current_records = ingest.read_runs(
            parsed, current_runs.selectExpr("run_id", "source", "datasetid AS dataset")
        )
        flattened = ingest.stage_flattened_records(current_records)
        undeclared_columns = collect_dataset_schemas(
            ingest.find_undeclared_columns(flattened), most_columns
        )

        def write_dataset(dataset: str) -> None:
            df = ingest.build_raw_table(
                flattened.where(F.col("dataset") == dataset),
                dataset,
                undeclared_columns[dataset],
            )
            raw_table(spark, output_dir, dataset).replace(df)

        run_concurrently(spark, datasets, write_dataset)

    def write_quarantine() -> None:
        name = datasets[0] if len(datasets) == 1 else "all"
        replace_table(
            ingest.get_quarantined_lines(parsed, current_runs),
            f"{output_dir}/quarantine/{name}_lines",
        )

    run_concurrently(spark, (write_raw_tables, write_quarantine), lambda write: write())
    return runs


def _ingest_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: str,
    fields: Sequence[str],
    most_columns: int,
) -> DataFrame:
    output_dir = resolve_output_folder(spark, output_dir)
    _ingest(
        spark,
        read_downloads(spark, data_dir).of_dataset(dataset),
        output_dir,
        [dataset],
        most_columns,
    )
    stored = raw_table(spark, output_dir, dataset).read()
    return stored.select(
        "run_id",
        "source",
        *(F.col(quoted(ingest.raw_column(name))).alias(name) for name in fields),
    )
