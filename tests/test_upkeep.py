"""Test that sales table compaction and dead-letter replay are correct and idempotent."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    append_rows,
    assert_matches_sql,
    seconds_after_noon,
    list_parquet_files,
    make_dataframe,
    records,
    make_sale,
    settings,
    collect_sorted_tuples,
)
from tillhouse.functions.clock import quarter_columns
from tillhouse.plans.corrections.maintenance import (
    repartition_as_daily_loads,
    sales_table_compaction,
)
from tillhouse.plans.corrections.stored_sales import store_sales
from tillhouse.schemas import SALES
from tillhouse.sources import compaction
from tillhouse.sources.compaction import compact_partitions, unsorted_writes
from tillhouse.sources.datasets import ARCHIVE, TOPIC_MESSAGES
from tillhouse.streaming.recovery import CorrectableKpis

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
QUARTERS_SQL = """
SELECT year(fecha_compra) AS anio, quarter(fecha_compra) AS trimestre, count(*) AS transacciones,
       count(DISTINCT fecha_compra) AS dias,
       sum(unidades * precio_unitario_gtq::DECIMAL(18, 2))::DOUBLE AS ingresos_gtq
FROM ventas_historial GROUP BY ALL
"""


@pytest.mark.parametrize(
    ("folder", "target"), [("sf0.01", 100_000), ("empty", 1 << 27)]
)
def test_compaction_reaches_target_file_size_and_preserves_rows(
    spark, tables, warehouse, folder, target
):
    report = sales_table_compaction(spark, tables[folder], warehouse.root.path, target)
    assert_matches_sql(report.select(report.columns[:5]), QUARTERS_SQL, tables[folder])
    for row in records(report):
        assert row["archivos_antes"] >= row["dias"] and 1 <= row["archivos"] <= -(
            -row["bytes_antes"] // target
        )
    table = warehouse.table("silver/ventas")
    assert collect_sorted_tuples(table.read(), *SALES.names) == collect_sorted_tuples(
        ARCHIVE.read(spark, tables[folder])
    )
    assert all(
        path.stat().st_size <= 2 * target
        for path, _ in list_parquet_files(Path(table.location()))
    )


def test_overlapping_unsorted_writes_restore_session_config(spark):
    original_value = spark.conf.get(MAX_WRITERS_CONF)
    first_context = ExitStack()
    first_context.enter_context(unsorted_writes(spark, 8))
    with unsorted_writes(spark, 8):
        first_context.close()
    assert spark.conf.get(MAX_WRITERS_CONF) == original_value


def test_compaction_skips_compact_partitions_and_rejects_corrupt_copy(
    spark, warehouse, monkeypatch
):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 5, 1)]
    table = store_sales(
        repartition_as_daily_loads(
            make_dataframe(spark, SALES, [make_sale(1, fecha_compra=d) for d in days])
        ),
        warehouse,
    )
    files_before = list_parquet_files(Path(table.location()))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="differs"):
        patch.setattr(
            compaction, "materialize", lambda df: df.replace("Arroz", "Arros")
        )
        compact_partitions(table)
    assert list_parquet_files(Path(table.location())) == files_before

    assert compact_partitions(table) > 0 and compact_partitions(table) == 0
    assert {
        path.parent.name
        for path, _ in files_before ^ list_parquet_files(Path(table.location()))
    } == {"trimestre=1"}


@pytest.fixture
def two_daily_files(spark, warehouse):
    sales = [make_sale(day, fecha_compra=date(2024, 1, day)) for day in (1, 2)]
    return store_sales(
        repartition_as_daily_loads(make_dataframe(spark, SALES, sales)), warehouse
    )


def test_compaction_writes_without_in_memory_sort(spark, two_daily_files, monkeypatch):
    original_replace = two_daily_files.replace_partitions
    stored_df = spark.read.parquet(two_daily_files.location())

    def explain_and_replace(df):
        explain_sql = "EXPLAIN INSERT INTO {stored} SELECT * FROM {rows}"
        (plan,) = spark.sql(
            explain_sql, stored=stored_df, rows=df.withColumns(quarter_columns())
        ).first()
        assert "WriteFiles" in plan and "Sort [" not in plan
        assert (
            int(spark.conf.get(MAX_WRITERS_CONF)) > 1
        ), "a task that opens its last writer falls back to sorting"
        return original_replace(df)

    monkeypatch.setattr(two_daily_files, "replace_partitions", explain_and_replace)
    assert compact_partitions(two_daily_files) > 0
    assert collect_sorted_tuples(two_daily_files.read(), "id_transaccion") == [
        (1,),
        (2,),
    ]


def test_failed_compaction_restores_session_config(spark, two_daily_files, monkeypatch):
    monkeypatch.setattr(
        two_daily_files,
        "replace_partitions",
        Mock(side_effect=OSError("made up for the test")),
    )
    with settings(spark, {MAX_WRITERS_CONF: "1"}):
        with pytest.raises(OSError, match="made up"):
            compact_partitions(two_daily_files)
        assert spark.conf.get(MAX_WRITERS_CONF) == "1"


def test_compaction_rejects_unpartitioned_table(warehouse):
    with pytest.raises(ValueError, match="not a partitioned table"):
        compact_partitions(warehouse.table("t"))


def test_interrupted_or_repeated_replay_counts_each_dead_letter_once(
    spark, runner, tmp_path, monkeypatch
):
    kpis = CorrectableKpis(runner)
    # Synthetic payloads: a valid sale, a missing timestamp and malformed JSON, then an unparseable timestamp.
    batches = [
        [
            (0, '{"timestamp": "2025-04-01T12:00:01Z", "total_gtq": 1.004}'),
            (1, '{"total_gtq": 2.004}'),
            (2, "{"),
        ],
        [(3, '{"timestamp": "ayer", "total_gtq": 4}')],
    ]
    for batch in batches:
        messages = [
            (0, offset, seconds_after_noon(offset), payload.encode())
            for offset, payload in batch
        ]
        kpis.consume(
            TOPIC_MESSAGES.stream(
                spark, append_rows(tmp_path, TOPIC_MESSAGES, messages)
            )
        )
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(
                kpis.marks,
                "append",
                Mock(side_effect=OSError("made up for the test: the job died")),
            )
            kpis.replay()
        kpis.replay()
    files_before = list_parquet_files(tmp_path)
    kpis.replay()
    assert list_parquet_files(tmp_path) == files_before
    assert (
        collect_sorted_tuples(
            kpis.read(), "ingresos_gtq", "ticket_promedio_gtq", "recuperados"
        )
        == [(7.01, 2.34, 2)] * 3
    )
    assert collect_sorted_tuples(kpis.dead_letters(), "posicion", "recuperado") == [
        (1, True),
        (2, False),
        (3, True),
    ]
