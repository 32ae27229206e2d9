"""Test that streaming results are independent of micro-batch boundaries and query restarts."""

import random
from itertools import count

import pytest

from cityshade.jobs import streams
from cityshade.sinks.versioned import VersionedTable
from cityshade.sources.tables import stream_table
from cityshade.streaming import indicators, pages
from tests.brute import downloads
from tests.brute.keys import group_by
from tests.support import assert_rows, duckdb_rows, append_tables

STREAMED_TABLES = {
    "stream_tree_density": "raw_trees",
    "stream_green_space_area": "raw_green_spaces",
    "stream_cooling_spaces": "raw_cooling_spaces",
    "stream_air_quality_windows": "raw_air_daily",
}


@pytest.fixture
def in_waves(spark, city, tmp_path, monkeypatch):
    """Run a job on three randomized batches. The second run fails after one commit, and a fourth must be a no-op."""

    def run_in_batches(job, table):
        rows = random.Random(0).sample(city[table], len(city[table]))
        input_dir = append_tables(
            tmp_path / "in", raw_arrondissements=city["raw_arrondissements"]
        )
        output_dir = str(tmp_path)
        job(spark, append_tables(input_dir, **{table: rows[0::3]}), output_dir)

        original_commit = VersionedTable._commit

        def commit_and_fail(*args):
            original_commit(*args)
            raise OSError("lost contact")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost contact"
        ):
            patch.setattr(VersionedTable, "_commit", commit_and_fail)
            job(spark, append_tables(input_dir, **{table: rows[1::3]}), output_dir)

        job(spark, append_tables(input_dir, **{table: rows[2::3]}), output_dir)
        version_paths = set(tmp_path.glob("streams/*/*/v*"))
        result_df = job(spark, input_dir, output_dir)
        assert set(tmp_path.glob("streams/*/*/v*")) == version_paths
        return result_df

    return run_in_batches


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_indicators_are_independent_of_batch_boundaries(city, in_waves, name):
    assert_rows(
        in_waves(getattr(streams, name), STREAMED_TABLES[name]),
        duckdb_rows(city, name)[1],
        tolerance=1e-5,
    )


def test_record_registry_counts_every_parseable_occurrence(city, in_waves):
    occurrences = [
        (record.get("datasetid"), record.get("recordid"), response["fetched_at"])
        for response in city["record_pages"]
        for record in downloads.parse_response_records(response) or []
    ]
    occurrences_by_key = group_by(occurrences, lambda occurrence: occurrence[:2])
    expected = [
        (*key, min(group)[2], max(group)[2], len(group))
        for key, group in occurrences_by_key.items()
        if None not in key
    ]
    assert_rows(in_waves(streams.stream_new_records, "record_pages"), expected)


def test_incremental_ingest_saves_records_from_first_parseable_response(
    spark, city, in_waves, tmp_path
):
    records = downloads.extract_page_records(city["record_pages"])

    def expected_progress(run_id, record_keys):
        offsets = {start + position for _, start, position in record_keys}
        record_ids = {records[key].get("recordid") for key in record_keys} - {None}
        next_start = next(offset for offset in count() if offset not in offsets)
        return (
            run_id,
            len({key[1] for key in record_keys}),
            len(record_keys),
            len(record_ids),
            next_start,
        )

    expected = [expected_progress(*run) for run in group_by(records, 0).items()]
    assert_rows(in_waves(streams.incremental_ingest, "record_pages"), expected)
    saved_df = pages.read_saved_records(spark, f"{tmp_path}/streams/saved_records")
    assert_rows(
        saved_df.select("run_id", "page_start", "record_no", "fields.adresse"),
        [
            (*key, downloads.as_object(record.get("fields")).get("adresse"))
            for key, record in records.items()
        ],
    )


def test_running_stream_processes_new_files(spark, sample, tmp_path):
    rows = sample["raw_cooling_spaces"]
    data_dir = append_tables(tmp_path, raw_cooling_spaces=rows[:50])
    query = indicators.start_cooling_sites(
        stream_table(spark, data_dir, "raw_cooling_spaces"), data_dir, every="1 second"
    )
    try:
        query.processAllAvailable()
        append_tables(data_dir, raw_cooling_spaces=rows[50:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        indicators.read_cooling_sites(spark, data_dir),
        duckdb_rows(sample, "stream_cooling_spaces")[1],
    )
