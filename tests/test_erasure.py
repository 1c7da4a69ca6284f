"""Tests that erasure removes inactive customer IDs from every stored file and preserves all other data."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.support import (
    list_parquet_files,
    make_dataframe,
    raw_sale,
    records,
    make_sale,
    settings,
    collect_sorted_tuples,
)
from tillhouse.operators.frames import salted_lookup
from tillhouse.plans.corrections import erasure
from tillhouse.plans.corrections.erasure import (
    customer_tables,
    erase_inactive_customers,
    store_layers,
)
from tillhouse.plans.lakehouse.gold import BY_COUNTRY, GLOBAL_KPIS
from tillhouse.plans.lakehouse.publishing import GoldLayer
from tillhouse.schemas import RAW_SALES, SALES
from tillhouse.sources.csv_files import read_report
from tillhouse.sources.tables import Table, Warehouse

ACTIVE_CUSTOMER_IDS = {1, 2}


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse seeded with active and inactive customers.

    Customer 1 is active in the archive and 2 in silver; 3 misses the cutoff by a day, and 4 has only an invalid row.
    """
    archive_rows = [
        make_sale(10, id_cliente=1, fecha_compra=date(2024, 4, 1)),
        make_sale(11, id_cliente=2, fecha_compra=date(2023, 1, 1)),
        make_sale(12, id_cliente=3, fecha_compra=date(2023, 1, 1)),
    ]
    pre_cutoff_sale = raw_sale(21, id_cliente=3, fecha_compra="2024-03-31")
    raw_rows = [
        raw_sale(20, id_cliente=2),
        pre_cutoff_sale,
        pre_cutoff_sale,
        raw_sale(22, id_cliente=4, unidades="dos"),
    ]
    raw_rows += [
        raw_sale(23, id_cliente=None),
        raw_sale(24, id_cliente=1, fecha_compra="2024-01-05"),
    ]
    store_layers(
        make_dataframe(spark, SALES, archive_rows),
        make_dataframe(spark, RAW_SALES, raw_rows),
        warehouse,
    )
    return warehouse


def collect_table_rows(warehouse):
    tables = customer_tables(warehouse).values()
    return [
        row
        for table in tables
        for row in records(table.read().orderBy("id_transaccion"))
    ]


def list_table_files(warehouse):
    return {
        file
        for table in customer_tables(warehouse).values()
        for file in list_parquet_files(Path(table.folder.path))
    }


def test_erases_only_inactive_ids_from_all_files_and_refreshes_gold(spark, stocked):
    rows_before = collect_table_rows(stocked)
    files_before = list_table_files(stocked)
    assert collect_sorted_tuples(erase_inactive_customers(stocked)) == [
        ("ventas_historial", 3, 1, 3, 2),
        ("ventas_limpias", 4, 1, 3, 2),
        ("ventas_raw", 6, 3, 4, 2),
    ]
    assert collect_table_rows(stocked) == [
        row if row["id_cliente"] in ACTIVE_CUSTOMER_IDS else row | {"id_cliente": None}
        for row in rows_before
    ]

    files_after = list_table_files(stocked)
    assert {path.parent.name for path, _ in files_before & files_after} == {
        "trimestre=2"
    }
    ids_on_disk = {
        customer_id
        for path, _ in files_after
        for customer_id in pq.ParquetFile(path).read()["id_cliente"].to_pylist()
    }
    assert ids_on_disk == {*ACTIVE_CUSTOMER_IDS, None}

    gold = GoldLayer(stocked)
    for spec in (GLOBAL_KPIS, BY_COUNTRY):
        gold_df = gold.read(spec)
        assert collect_sorted_tuples(
            gold_df, "clientes_unicos", spec.revenue_column
        ) == [(2, 80.0)]
        assert collect_sorted_tuples(
            read_report(spark, gold.csv_folder(spec), gold_df.schema)
        ) == collect_sorted_tuples(gold_df)

    assert (
        collect_sorted_tuples(erase_inactive_customers(stocked), "filas_cambiadas")
        == [(0,)] * 3
    )
    assert list_table_files(stocked) == files_after


def test_rerun_completes_failed_erasure_and_logs_retained_location(
    spark, stocked, monkeypatch, caplog
):
    original_bronze_path = customer_tables(stocked)["ventas_raw"].location()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(
            Table,
            "replace",
            Mock(side_effect=OSError("made up for the test: the job died")),
        )
        erase_inactive_customers(stocked)

    rerun_warehouse = Warehouse(spark, stocked.root.path)
    assert collect_sorted_tuples(
        erase_inactive_customers(rerun_warehouse), "filas_cambiadas", "clientes"
    ) == [(0, 2), (0, 2), (3, 2)]
    assert collect_sorted_tuples(
        GoldLayer(rerun_warehouse).read(GLOBAL_KPIS), "clientes_unicos"
    ) == [(2,)]
    assert original_bronze_path in caplog.text and list_parquet_files(
        Path(original_bronze_path)
    )


def test_reads_each_table_once_to_find_inactive_ids_and_once_to_rewrite(
    spark, stocked, monkeypatch
):
    tables_read, original_read = [], Table.read

    def spy_read(table, *args):
        tables_read.append(Path(table.folder.path).name)
        return original_read(table, *args)

    monkeypatch.setattr(Table, "read", spy_read)
    monkeypatch.setattr(GoldLayer, "publish", Mock())
    erase_inactive_customers(stocked).collect()
    assert Counter(tables_read) == dict.fromkeys(customer_tables(stocked), 2)


def test_rewrites_partitions_without_sorting_and_restores_config(
    spark, stocked, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    has_enough_writers = []
    original_replace_partitions = Table.replace_partitions

    def spy_replace_partitions(table, df):
        has_enough_writers.append(
            int(spark.conf.get(config_key)) > len(table.partitions_of(df))
        )
        return original_replace_partitions(table, df)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    erase_inactive_customers(stocked)
    assert has_enough_writers == [True, True] and spark.conf.get(config_key) == "0"


def test_report_matches_table_counts_with_nulls_and_duplicates(spark, warehouse):
    """Customer 5 has only an undated archived sale and is retained; 6 also has an invalid row and is erased."""
    old_date = date(2022, 2, 2)
    purchases = [
        (1, old_date),
        (1, date(2024, 4, 1)),
        (3, old_date),
        (3, date(2023, 8, 8)),
        (None, old_date),
        (5, None),
        (6, None),
    ]
    archive_rows = [
        make_sale(n, id_cliente=customer_id, fecha_compra=day)
        for n, (customer_id, day) in enumerate(purchases)
    ]
    raw_rows = [
        raw_sale(None, id_cliente=3, fecha_compra="2024-01-01"),
        raw_sale(None, id_cliente=4),
    ]
    raw_rows += [
        raw_sale(20, id_cliente=6, unidades=None),
        raw_sale(21, id_cliente=None, fecha_compra="2023-01-01"),
    ]
    store_layers(
        make_dataframe(spark, SALES, archive_rows * 2),
        make_dataframe(spark, RAW_SALES, raw_rows * 2),
        warehouse,
    )

    report_df = erase_inactive_customers(warehouse)
    assert collect_sorted_tuples(report_df) == [
        ("ventas_historial", 14, 6, 4, 2),
        ("ventas_limpias", 2, 1, 1, 0),
        ("ventas_raw", 8, 6, 3, 0),
    ]
    assert collect_sorted_tuples(report_df, "tabla", "filas", "clientes") == sorted(
        (name, *table.read().agg(count("*"), count_distinct("id_cliente")).first())
        for name, table in customer_tables(warehouse).items()
    )


@pytest.mark.parametrize("card", [1, 3, None], ids=["active", "lapsed", "anonymous"])
def test_skewed_customer_key_is_spread_across_partitions(
    spark, warehouse, monkeypatch, card
):
    archive_rows = [
        make_sale(n, id_cliente=card if n % 4 else n, fecha_compra=date(2023, 1, 1))
        for n in range(4000)
    ]
    store_layers(
        make_dataframe(spark, SALES, archive_rows),
        make_dataframe(spark, RAW_SALES, [raw_sale(1, id_cliente=1)]),
        warehouse,
    )
    partition_sizes = []

    def spy_salted_lookup(*args, **kwargs):
        joined_df = salted_lookup(*args, **kwargs)
        partition_sizes.extend(
            Counter(
                partition_id
                for partition_id, *_ in joined_df.select(
                    spark_partition_id(), "*"
                ).collect()
            ).values()
        )
        return joined_df

    monkeypatch.setattr(erasure, "salted_lookup", spy_salted_lookup)
    shuffle_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_config):
        report_df = erase_inactive_customers(warehouse)
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000
    assert collect_sorted_tuples(report_df, "filas_cambiadas")[-1] == (
        4000 if card == 3 else 1000,
    )


def test_raises_when_rewrite_misses_inactive_ids(spark, stocked, monkeypatch):
    def incomplete_lookup(df, inactive_df, *args, **kwargs):
        return salted_lookup(df, inactive_df.where("id_cliente != 4"), *args, **kwargs)

    monkeypatch.setattr(erasure, "salted_lookup", incomplete_lookup)
    with pytest.raises(
        RuntimeError, match="erased 2 ids from .*ventas_raw instead of 3"
    ):
        erase_inactive_customers(stocked)
