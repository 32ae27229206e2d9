"""Test file I/O, versioned tables and catalog tables."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cityshade.operators.columns import MissingColumnsError
from cityshade.sinks import versioned
from cityshade.sinks.files import write_csv
from cityshade.sinks.versioned import VersionedTable
from cityshade.sinks.warehouse import Warehouse, table_name
from cityshade.sources.files import (
    select_indicator_fields,
    read_csv,
    read_json_or_csv,
    read_csv_with_schema,
    read_padded_csv,
)
from cityshade.workspace import get_shared_folder, repartition_if_small
from tests.support import assert_rows, read_part_files

BOM = "\N{BYTE ORDER MARK}"


def make_dataframe(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS t(id, name)"
    )


def with_injected_failure(df):
    return df.withColumn(
        "name",
        F.when(F.col("id") > 0, F.raise_error("stopped")).otherwise(F.col("name")),
    )


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_csv_round_trip_is_lossless(spark, tmp_path, byte_order_mark):
    texts = [
        None,
        "",
        " ",
        " outer ",
        'a "b", c',
        '"',
        '""',
        "é\\",
        '\\"',
        "#1",
        "\t",
        "NULL",
    ]
    texts += ["x\ny", "x\r\ny", "x\ry", "x\r"]
    df = spark.createDataFrame(
        [(text, 0.1 + i / 3e7) for i, text in enumerate(texts)],
        "text string, value double",
    )
    write_csv(df.repartition(2), str(tmp_path / "out"), byte_order_mark)
    assert {text.splitlines()[0] for text in read_part_files(tmp_path / "out")} == {
        BOM * byte_order_mark + "text,value"
    }
    assert set(
        read_csv_with_schema(spark, str(tmp_path / "out"), df.schema).collect()
    ) == set(df.collect())
    assert set(
        read_csv(spark, str(tmp_path / "out"), inferSchema=True).collect()
    ) == set(df.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r\r\n"])
def test_read_csv_handles_bom_carriage_returns_and_blank_lines(
    spark, tmp_path, line_end
):
    (tmp_path / "in.csv").write_bytes(
        line_end.join([f"{BOM}b,fields.a", "", "1,é", "", '2,"x, y"', "", ""]).encode()
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.columns == ["b", "fields.a"]
    assert_rows(df, [("1", "é"), ("2", "x, y")])


def test_read_padded_csv_trims_whitespace_and_normalizes_headers(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{BOM}year , lib qual\n2021 , Dégradé  \n", encoding="utf-8"
    )
    assert read_padded_csv(spark, str(tmp_path / "in.csv")).first().asDict() == {
        "year": "2021",
        "lib_qual": "Dégradé",
    }


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_json_takes_precedence_over_csv_and_malformed_json_raises(spark, tmp_path):
    def read_districts():
        return select_indicator_fields(
            read_json_or_csv(spark, str(tmp_path / "sites")), "cooling_spaces"
        )

    (tmp_path / "sites.csv").write_text("nom,fields.arrondissement\na,75001\n")
    assert_rows(read_districts(), [("75001",)])
    json_text = json.dumps(
        [{"fields": {"arrondissement": 75002.0}}, {"fields": {"nom": "b"}}], indent=1
    )
    (tmp_path / "sites.json").write_text(json_text)
    assert_rows(read_districts(), [("75002.0",), (None,)])
    (tmp_path / "sites.json").write_text(json_text[:-9])
    with pytest.raises(Exception, match="Malformed"):
        read_districts().collect()


def test_json_reader_preserves_raw_values_without_rereading_file(spark, tmp_path):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    records = (
        f'{{"id": {number}.10,\r\n "fields": {{"nom": "é", "at": [1e3, [2]]}}}}'
        for number in range(2000)
    )
    file_size = (tmp_path / "sites.json").write_bytes(
        (BOM + "[" + ",\n".join(records) + "]\n").encode()
    )
    initial_bytes_read = get_bytes_read()
    rows = (
        read_json_or_csv(spark, str(tmp_path / "sites"))
        .select("id", "fields.nom", "fields.at")
        .collect()
    )
    assert rows == [(f"{number}.10", "é", "[1e3, [2]]") for number in range(2000)]
    assert get_bytes_read() - initial_bytes_read < 3 * file_size


@pytest.mark.parametrize(
    "columns",
    [
        "'7.0' AS c_ar, '5' AS surface, 'a' AS l_aroff, '[1,2]' AS geom_coordinates",
        "'[1,2]' AS `fields.geom.coordinates`, 'a' AS `fields.l_aroff`, 5 AS `fields.surface`, 7 AS `fields.c_ar`",
        "struct(7 AS c_ar, 5 AS surface, 'a' AS l_aroff, struct(array(1, 2) AS coordinates) AS geom) AS fields",
        """7 AS c_ar, 5 AS surface, 'a' AS l_aroff, '{"coordinates": [1, 2]}' AS geom""",
    ],
)
def test_select_indicator_fields_supports_flat_and_nested_schemas(spark, columns):
    assert_rows(
        select_indicator_fields(spark.sql(f"SELECT {columns}"), "arrondissements"),
        [(7, 5.0, "a", "[1,2]")],
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(make_dataframe(spark, (1, "old")))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            with_injected_failure(make_dataframe(spark, (1, "new")).repartition(2))
        )
    assert_rows(table.read(), [(1, "old")])
    table.replace(make_dataframe(spark, (2, "new")))
    assert_rows(table.read(), [(2, "new")])


def test_upserts_are_idempotent_and_compacted_into_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_MERGE", 1)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    for version in (0, 0, 1, 1, 2, 2, 3):
        table.upsert(
            make_dataframe(spark, (0, f"v{version}"), (version + 1, "new")), version
        )
    assert_rows(table.read(), [(0, "v3"), *((key, "new") for key in range(1, 5))])
    assert_rows(
        table.read(before=2, matching=make_dataframe(spark, (0, ""), (3, ""))),
        [(0, "v1")],
    )
    assert list(tmp_path.glob("v0000000002-snapshot-*"))


def test_small_upserts_avoid_full_table_scan_and_rewrite(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_MERGE", 1)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2_000_000).selectExpr("int(id)", "'old' AS name"), 0)
    for version in (1, 2, 3):
        table.upsert(
            make_dataframe(spark, (0, f"v{version}"), (version, "new")), version
        )
    assert len(list(tmp_path.glob("v*-snapshot-*"))) == 1

    settings("spark.sql.adaptive.enabled", "false")
    matched_df = table.read(matching=make_dataframe(spark, (0, ""), (1, ""), (9, "")))
    assert_rows(matched_df, [(0, "v3"), (1, "new"), (9, "old")])
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 600_000
    )


def test_catalog_tables_support_append_by_name_truncate_and_recreate(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    warehouse.create("names", {"id": "bigint", "name": "varchar(3)"})
    warehouse.load("names", make_dataframe(spark, (1, "a")))
    warehouse.load_with_drift(
        "names", make_dataframe(spark, (2, "b")).select("name", "id")
    )
    assert_rows(
        spark.sql(f"SELECT * FROM {warehouse.database}.names"), [(1, "a"), (2, "b")]
    )

    warehouse.load("names", make_dataframe(spark, (3, "c")), truncate=True)
    for truncate in (False, True):
        with pytest.raises(PySparkException, match="length"):
            warehouse.load("names", make_dataframe(spark, (4, "long")), truncate)
    with pytest.raises(MissingColumnsError):
        warehouse.load("names", spark.range(1))
    assert_rows(warehouse.read("names", "name"), [("c",)])

    warehouse.load_with_drift("names", spark.range(1))
    assert_rows(warehouse.read("names"), [(0,)])


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace("names", make_dataframe(spark, (1, "a")))
    assert_rows(
        Warehouse(spark, str(tmp_path), "another_session").read("names"), [(1, "a")]
    )


def test_failed_append_preserves_rows_and_schema_persists_across_sessions(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create("names", {"id": "bigint", "name": "varchar(3)"})
    warehouse.load("names", make_dataframe(spark, (1, "a")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versioned, "touch", lambda *_: 1 / 0)
        warehouse.load("names", make_dataframe(spark, (2, "b")))
    reopened_warehouse = Warehouse(spark, str(tmp_path), "later_session")
    with pytest.raises(PySparkException, match="length"):
        reopened_warehouse.load("names", make_dataframe(spark, (3, "too long")))
    reopened_warehouse.load("names", make_dataframe(spark, (4, "d")))
    assert_rows(reopened_warehouse.read("names"), [(1, "a"), (4, "d")])


def test_splittable_csv_is_read_in_parallel_and_fails_on_malformed_record(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "4000")
    (tmp_path / "whole.csv").write_text(
        f"{BOM}a,b\r\n\r\n" + "".join(f'{i},"x, y"\r\n' for i in range(2000))
    )
    df = read_csv(spark, str(tmp_path / "whole.csv"), splittable=True).withColumn(
        "task", F.spark_partition_id()
    )
    rows = df.collect()
    assert [row[:2] for row in rows] == [
        (str(i), "x, y") for i in range(2000)
    ] and rows[-1].task > 3
    (tmp_path / "broken.csv").write_text('a,b\n1,"x\ny"\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "broken.csv"), splittable=True).select(
            "a"
        ).collect()


def test_labels_are_sanitized_to_unique_table_names():
    names = [table_name(label) for label in ("trees", "Trees", "../trees", "", "é")]
    assert names[0] == "trees"
    assert len(set(names)) == 5 and all(
        name.isidentifier() and name.isascii() and name.islower() for name in names
    )


def test_only_small_tables_are_repartitioned_to_default_parallelism(spark):
    small_df = spark.range(1000, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(small_df).select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
