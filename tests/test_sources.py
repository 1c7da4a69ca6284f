"""Test warehouse tables, scratch storage, CSV files and Kafka topics."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, udf, when

from tests.support import (
    seconds_after_noon,
    list_parquet_files,
    make_dataframe,
    settings,
    collect_sorted_tuples,
)
from tillhouse.folders import Folder
from tillhouse.schemas import MESSAGES
from tillhouse.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import CsvFiles, read_uniform_csv, write_report
from tillhouse.sources.datasets import TILL_EVENTS
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import Warehouse, partition_by_id_range, single_partition
from tillhouse.sources.topics import KafkaTopic

KEY_VALUE_SCHEMA = "k long, v string"


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_overwrites_all_partitions_and_preserves_column_order(
    spark, tmp_path, file_format
):
    table = Warehouse(spark, str(tmp_path), file_format).table("t", ["k"])
    assert (
        table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
        == 2
    )
    previous_df = table.read()
    previous_location = table.location()
    assert table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "c")])) == 1
    assert collect_sorted_tuples(table.read()) == [(3, "c")]
    assert collect_sorted_tuples(previous_df) == [(1, "a"), (2, "b")]
    assert table.superseded() == [previous_location]


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("t", ["k"])
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    failing_df = spark.range(4).select(
        col("id").alias("k"),
        when(col("id") < 3, "x").otherwise(raise_error("boom")).alias("v"),
    )
    with pytest.raises(Exception, match="boom"):
        getattr(table, write)(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_task_retries_do_not_duplicate_or_lose_rows(spark, warehouse):
    @udf("string", useArrow=False)
    def fail_on_first_attempt(key: int) -> str:
        if key % 5000 == 4999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: this task's machine is gone")
        return "v"

    def make_flaky_dataframe(start: int) -> DataFrame:
        return spark.range(start, start + 10_000, numPartitions=2).select(
            col("id").alias("k"), fail_on_first_attempt("id").alias("v")
        )

    table = warehouse.table("t", partition_by_id_range("k", ids_per_range=4000))
    assert table.replace(make_flaky_dataframe(0)) == 10_000
    table.insert_missing(make_flaky_dataframe(5000), ["k"])
    merge_on_read_table = MergeOnReadTable(
        warehouse, "keyed", ["k"], partition_by_id_range("k", ids_per_range=4000)
    )
    for start in (0, 5000):
        merge_on_read_table.upsert(make_flaky_dataframe(start))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(merge_on_read_table.read())
        == [(key, "v") for key in range(15_000)]
    )


def test_insert_missing_does_not_update_existing_rows(spark, warehouse):
    table = warehouse.table("t", partition_by_id_range("k"))
    for rows in ([(1, "a")], [(1, "x"), (2, "b")], [(2, "y")], []):
        table.insert_missing(make_dataframe(spark, KEY_VALUE_SCHEMA, rows), ["k"])
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_append_evolves_table_schema(spark, warehouse):
    table = warehouse.table("t")
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    table.append(make_dataframe(spark, "extra int, k long", [(7, 2)]))
    assert collect_sorted_tuples(table.read()) == [(1, "a", None), (2, None, 7)]


def test_crash_during_schema_evolution_does_not_expose_older_version(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t")
    for count in (1, 5):
        table.replace(spark.range(count))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(
            Folder,
            "move_to",
            Mock(side_effect=OSError("made up for the test: the job died")),
        )
        table.append(make_dataframe(spark, "id long, extra int", [(9, 9)]))
    assert collect_sorted_tuples(table.read()) == [(n,) for n in range(5)]

    (schema_file,) = Path(table.location()).glob("_schema*")
    schema_file.write_text("")
    with pytest.raises(ValueError, match="Expecting value"):
        table.read()


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    table = warehouse.table("t", partition_by_id_range("id", ids_per_range=50))
    table.append(spark.range(100, numPartitions=10))
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(n,) for n in range(100)]
    assert len(table.read().inputFiles()) == 2


def test_compaction_rejects_file_sink_table(spark, tables, runner):
    stream = runner.append("t", TILL_EVENTS.stream(spark, tables["awkward"]))
    stream.result()
    with pytest.raises(ValueError, match="file sink"):
        stream.table.compact()


def test_rewrite_can_truncate_table_and_creates_no_new_versions(spark, warehouse):
    table = warehouse.table("t", single_partition())
    for rows in ([(1, "a")], [], [(2, "b")]):
        table.rewrite(make_dataframe(spark, KEY_VALUE_SCHEMA, rows))
        assert collect_sorted_tuples(table.read()) == rows
    assert table.superseded() == []


def test_missing_inputs_raise_file_not_found(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.table("never_written").read()
    with pytest.raises(FileNotFoundError):
        TILL_EVENTS.stream(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_root(cluster_session)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folder = scratch_folder(spark)
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_csv_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [
        "n,texto",
        *(f'{n},"línea, {n}"' if n % 50 else "" for n in range(2, 3000)),
        "n,texto",
    ]
    (tmp_path / "grande.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        files = CsvFiles.open(spark, str(tmp_path), numbered=True)
        assert collect_sorted_tuples(
            CsvFiles.open(spark, str(tmp_path)).rows({"n": "n"})
        ) == collect_sorted_tuples(files.rows({"n": "n"}))
    assert collect_sorted_tuples(files.lines, "linea", "texto") == list(
        enumerate(lines, start=1)
    )
    assert files.rows({"n": "n"}).count() == sum(map(bool, lines)) - 1


def test_csv_columns_are_resolved_by_per_file_header(spark, tmp_path):
    (tmp_path / "uno.csv").write_text('a,b\n1," x, ""y"" "\n2\n3,,surplus\n')
    (tmp_path / "dos.csv").write_text("c,b,a\n?,z,4\n")
    df = CsvFiles.open(spark, str(tmp_path)).rows({"a": "a", "b": "b"})
    assert collect_sorted_tuples(df, "a", "b") == [
        ("1", ' x, "y" '),
        ("2", None),
        ("3", None),
        ("4", "z"),
    ]


@pytest.mark.parametrize("bytes_per_broadcast", [1 << 20, 400])
def test_csv_files_on_disk_are_read_without_copy_or_shuffle(
    spark, tmp_path, monkeypatch, bytes_per_broadcast
):
    monkeypatch.setattr(csv_files, "_HEADER_BYTES_PER_BROADCAST", bytes_per_broadcast)
    for file_index in range(8):
        (tmp_path / f"{file_index}.csv").write_text(
            "n\n" + "".join(f"{n * 7919**3}\n" for n in range(20_000))
        )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    existing_files = list_parquet_files(checkpoint_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        files = CsvFiles.open(spark, str(tmp_path))
        df = files.rows({"n": "n"})
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.count() == 160_000 and (files.shares > 1) == (
            bytes_per_broadcast == 400
        )
    assert (
        sum(
            path.stat().st_size
            for path, _ in list_parquet_files(checkpoint_dir) - existing_files
        )
        < 10_000
    )


def test_write_report_replaces_previous_file_only_on_success(spark, tmp_path):
    report_dir = tmp_path / "informe"
    df = spark.range(1, numPartitions=1)
    write_report(df, str(report_dir))
    with pytest.raises(Exception, match="boom"):
        write_report(
            df.select(raise_error("boom").cast("int").alias("id")), str(report_dir)
        )
    assert [path.read_text() for path in report_dir.rglob("*.csv")] == ["id\n0\n"]
    write_report(df.withColumn("id", lit(7)), str(report_dir))
    assert [path.read_text() for path in report_dir.rglob("*.csv")] == ["id\n7\n"]


def test_read_uniform_csv_supports_schema_inference(spark, tmp_path):
    (tmp_path / "uno.csv").write_text("n,dia,precio\n1,2024-01-31,2.5\n")
    assert collect_sorted_tuples(
        read_uniform_csv(spark, str(tmp_path), infer_types=True)
    ) == [(1, date(2024, 1, 31), 2.5)]


def test_kafka_maps_records_to_messages_and_start_positions_to_options(spark):
    topic = KafkaTopic("broker.invalid:9092", "ventas")
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = topic.as_messages(
        make_dataframe(
            spark, schema, [(None, b"{}", "ventas", 2, 40, seconds_after_noon(0))]
        )
    )
    assert messages_df.schema == MESSAGES
    assert collect_sorted_tuples(messages_df) == [(2, 40, seconds_after_noon(0), b"{}")]
    assert topic.read_options("latest")["startingOffsets"] == "latest"
    assert (
        topic.read_options(seconds_after_noon(0))["startingTimestamp"]
        == "1743508800000"
    )


@pytest.fixture
def writes(monkeypatch):
    """Record DataFrameWriter calls without writing data, since the connectors are not installed."""
    recorded_writes = []

    def mock_init(writer: DataFrameWriter, df: DataFrame) -> None:
        write_config = {"columns": df.columns}
        java_writer = Mock()
        java_writer.option.side_effect = (
            lambda key, value: write_config.update({key: value}) or java_writer
        )
        for name in ("format", "mode", "partitionBy", "save"):
            getattr(java_writer, name).side_effect = (
                lambda *args, name=name: write_config.update({name: [*map(str, args)]})
                or java_writer
            )
        writer._df, writer._spark, writer._jwrite = df, df.sparkSession, java_writer
        recorded_writes.append(write_config)

    monkeypatch.setattr(DataFrameWriter, "__init__", mock_init)
    return recorded_writes


def test_kafka_send_writes_only_value_column_with_topic_options(spark, writes):
    topic = KafkaTopic("broker.invalid:9092", "ventas", options={"kafka.acks": "all"})
    topic.send(make_dataframe(spark, MESSAGES, [(0, 0, seconds_after_noon(0), b"{}")]))
    expected_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "ventas",
        "kafka.acks": "all",
    }
    assert writes == [
        {"columns": ["value"], "format": ["kafka"], "save": [], **expected_options}
    ]


def test_delta_write_overwrites_data_and_schema_in_place(spark, tmp_path, writes):
    Warehouse(spark, str(tmp_path), "delta").table(
        "t", partition_by_id_range("k")
    ).create_if_missing(KEY_VALUE_SCHEMA)
    assert writes == [
        {
            "columns": ["k", "v", "tramo"],
            "format": ["delta"],
            "partitionBy": ["List(tramo)"],
            "mode": ["overwrite"],
            "save": [str(tmp_path / "t")],
            "mergeSchema": "true",
            "overwriteSchema": "true",
            "partitionOverwriteMode": "static",
        }
    ]
