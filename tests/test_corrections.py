"""Tests that corrections update only the affected data and are idempotent."""

from datetime import date
from pathlib import Path

from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    make_change,
    list_parquet_files,
    make_dataframe,
    make_sale,
    collect_sorted_tuples,
)
from tillhouse.plans.corrections.changes import (
    filter_invalid_changes,
    filter_valid_changes,
)
from tillhouse.plans.corrections.incremental import QuarterlySummary
from tillhouse.plans.corrections.stored_sales import (
    merge_changes,
    recategorise_quarter,
    store_sales,
)
from tillhouse.registry import expected_sql
from tillhouse.schemas import PRODUCTS, SALE_CHANGES, SALES
from tillhouse.sources.datasets import ARCHIVE, CHANGES

ONE_SALE_PER_QUARTER = [
    make_sale(quarter, fecha_compra=date(2024, 3 * quarter, 1))
    for quarter in (1, 2, 3, 4)
]


def test_every_change_is_either_valid_or_invalid(spark, tables):
    changes = CHANGES.read(spark, tables["awkward"])
    assert collect_sorted_tuples(
        filter_valid_changes(changes).union(filter_invalid_changes(changes))
    ) == collect_sorted_tuples(changes)


def test_merge_can_empty_partitions_without_rewriting_unaffected_ones(spark, warehouse):
    table = store_sales(make_dataframe(spark, SALES, ONE_SALE_PER_QUARTER), warehouse)
    q4_partition = Path(table.location(), "anio=2024/trimestre=4")
    files_before = list_parquet_files(q4_partition)
    changes = [
        make_change(1, 1, anulada=True),
        make_change(2, 2, fecha_compra=date(2024, 8, 8), pais=None),
        make_change(3, 99, anulada=True),
    ]
    for _ in range(2):
        merge_changes(table, make_dataframe(spark, SALE_CHANGES, changes))
        assert collect_sorted_tuples(
            table.read(), "id_transaccion", "pais", "motivo"
        ) == [
            (2, None, "precio"),
            (3, "Norte", None),
            (4, "Norte", None),
        ]
    assert list_parquet_files(q4_partition) == files_before


def test_out_of_order_change_does_not_restore_voided_sale(spark, warehouse):
    def merge_and_collect_units(*changes):
        merge_changes(table, make_dataframe(spark, SALE_CHANGES, changes))
        return collect_sorted_tuples(table.read(), "id_transaccion", "unidades")

    table = store_sales(
        make_dataframe(spark, SALES, [make_sale(1), make_sale(2)]), warehouse
    )
    assert merge_and_collect_units(
        make_change(1, 1, 5, anulada=True), make_change(2, 2, 5, unidades=9)
    ) == [(2, 9)]
    assert merge_and_collect_units(
        make_change(3, 1, 4), make_change(4, 2, 4, unidades=3)
    ) == [(2, 9)]
    assert merge_and_collect_units(make_change(5, 1, 5, unidades=4)) == [(1, 4), (2, 9)]
    table = store_sales(make_dataframe(spark, SALES, [make_sale(2)]), warehouse)
    assert merge_and_collect_units(make_change(4, 2, 4, unidades=3)) == [(2, 3)]


def test_reprocessing_overwrites_only_target_partition(spark, warehouse):
    table = store_sales(make_dataframe(spark, SALES, ONE_SALE_PER_QUARTER), warehouse)
    files_before = list_parquet_files(Path(table.location()))
    for _ in range(2):
        recategorise_quarter(
            table, make_dataframe(spark, PRODUCTS, [("Arroz", "Granos", 10.0)]), 2024, 2
        )
    assert [
        category
        for _, category in collect_sorted_tuples(
            table.read(), "id_transaccion", "categoria"
        )
    ] == [
        "Despensa",
        "Granos",
        "Despensa",
        "Despensa",
    ]
    assert {
        path.parent.name
        for path, _ in files_before ^ list_parquet_files(Path(table.location()))
    } == {"trimestre=2"}


def test_incremental_refresh_with_overlapping_batches_matches_full_rebuild(
    spark, tables, warehouse
):
    changes = CHANGES.read(spark, tables["awkward"])
    summary = QuarterlySummary(ARCHIVE.read(spark, tables["awkward"]), warehouse)
    summary.build()
    for batch_filter in (
        col("id_cambio") < 60,
        col("id_cambio") >= 40,
        col("id_cambio") < 60,
    ):
        summary.refresh(changes.where(batch_filter))
    assert_matches_sql(
        summary.read(), expected_sql("gold_incremental_refresh"), tables["awkward"]
    )
