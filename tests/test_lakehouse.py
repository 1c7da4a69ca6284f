"""Tests for the batch pipeline: cleaning rules, gold tables, publishing and recovery."""

import csv
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, rand

from tests.support import (
    make_dataframe,
    raw_sale,
    records,
    collect_sorted_tuples,
    write_sales_csv,
)
from tillhouse.plans.lakehouse import gold
from tillhouse.plans.lakehouse.bronze import (
    append_with_schema_evolution,
    bronze_table,
    read_deliveries,
)
from tillhouse.plans.lakehouse.chain import LakehousePipeline, StageFailedError
from tillhouse.plans.lakehouse.publishing import GoldLayer
from tillhouse.plans.lakehouse.silver import clean_sales, load_silver, get_rejected_rows
from tillhouse.schemas import RAW_SALES
from tillhouse.sources.csv_files import CsvFiles, read_uniform_csv
from tillhouse.sources.datasets import RAW_EXPORT


def test_clean_sales_normalizes_text_casts_types_and_derives_columns(spark):
    raw_row = raw_sale(
        1,
        pais="  eL  norte ",
        producto=" arroz ",
        unidades="3.7",
        precio_unitario_gtq=" 12.345",
    )
    (row,) = records(clean_sales(make_dataframe(spark, RAW_SALES, [raw_row])))
    assert (row["pais"], row["producto"], row["fecha_compra"]) == (
        "El  Norte",
        "arroz",
        date(2024, 5, 17),
    )
    assert (row["unidades"], row["precio_unitario_gtq"], row["total_gtq"]) == (
        3,
        12.345,
        37.04,
    )
    assert (row["anio"], row["trimestre"], row["mes"]) == (2024, 2, 5)


def test_deduplication_keeps_smallest_valid_row_per_id(spark):
    raw_rows = [
        raw_sale(transaction_id, unidades=units)
        for transaction_id in (1, None)
        for units in ("0", "10", "9")
    ]
    assert collect_sorted_tuples(
        clean_sales(make_dataframe(spark, RAW_SALES, raw_rows)),
        "id_transaccion",
        "unidades",
    ) == [
        (None, 9),
        (1, 9),
    ]


def test_rejected_rows_report_first_failure_and_keep_raw_values(spark):
    raw_rows = [
        raw_sale(1, fecha_compra="ayer", unidades="0"),
        raw_sale(2, unidades=" 0 ", precio_unitario_gtq=None),
        raw_sale(3, precio_unitario_gtq="NaN"),
        raw_sale(4),
    ]
    rejected_rows = collect_sorted_tuples(
        get_rejected_rows(make_dataframe(spark, RAW_SALES, raw_rows)),
        "id_transaccion",
        "unidades",
        "motivo",
    )
    assert rejected_rows == [
        (1, "0", "bad_date"),
        (2, " 0 ", "bad_units"),
        (3, "2", "bad_price"),
    ]


def test_cleaning_is_idempotent_and_ignores_row_order_and_duplicates(spark, tables):
    raw_df = RAW_EXPORT.read(spark, tables["awkward"])
    cleaned_df = clean_sales(raw_df)
    assert collect_sorted_tuples(clean_sales(cleaned_df)) == collect_sorted_tuples(
        cleaned_df
    )
    assert collect_sorted_tuples(
        clean_sales(raw_df.union(raw_df).orderBy(rand(1)))
    ) == collect_sorted_tuples(cleaned_df)


def test_top_products_breaks_ties_by_name_and_respects_limit(spark):
    sales_df = clean_sales(
        make_dataframe(
            spark,
            RAW_SALES,
            [raw_sale(n, producto=name) for n, name in enumerate([*"bBaa", None])],
        )
    )
    assert [
        row["producto"] for row in records(replace(gold.TOP_PRODUCTS, top=3)(sales_df))
    ] == ["a", None, "B"]


def test_approximate_distinct_counts_are_within_tolerance(spark, tables):
    sales_df = clean_sales(RAW_EXPORT.read(spark, tables["sf0.01"]))
    (exact_kpis,), (approx_kpis,) = (
        records(replace(gold.GLOBAL_KPIS, approximate=approximate)(sales_df))
        for approximate in (False, True)
    )
    assert approx_kpis == pytest.approx(exact_kpis, rel=0.06)


def test_published_tables_and_csv_exports_match_direct_aggregation(
    spark, tables, warehouse
):
    sales_df = clean_sales(RAW_EXPORT.read(spark, tables["awkward"]))
    load_silver(sales_df, warehouse)
    gold_layer = GoldLayer(warehouse)
    gold_layer.publish()
    for spec in gold.GOLD_TABLES:
        expected = records(spec(sales_df))
        assert records(gold_layer.read(spec)) == expected
        (csv_path,) = Path(gold_layer.csv_folder(spec)).glob("*.csv")
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            for csv_row, row in zip(csv.DictReader(csv_file), expected, strict=True):
                assert {
                    name: None if value is None else type(value)(csv_row[name])
                    for name, value in row.items()
                } == row


@pytest.mark.parametrize(
    ("read", "units_type"),
    [(read_deliveries, "string"), (partial(read_uniform_csv, infer_types=True), "int")],
    ids=["by header", "inferred"],
)
def test_pipeline_runs_end_to_end_from_csv_to_report(
    warehouse, tmp_path, capsys, read, units_type
):
    write_sales_csv(
        tmp_path / "in" / "mayo.csv",
        [raw_sale(1), raw_sale(1), raw_sale(2, unidades="0"), raw_sale(3)],
    )
    pipeline = LakehousePipeline(str(tmp_path / "in"), warehouse, read)
    pipeline.run()
    assert dict(bronze_table(warehouse).read().dtypes)["unidades"] == units_type
    assert collect_sorted_tuples(pipeline.control_totals()) == sorted(
        [
            ("ventas_raw", 4, None),
            ("ventas_limpias", 2, 40.0),
            *((spec.name, 1, 40.0) for spec in gold.GOLD_TABLES),
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        spec.title in stdout and spec.name in stdout for spec in gold.GOLD_TABLES
    )


def test_failed_stage_skips_downstream_stages_and_rerun_recovers(warehouse, tmp_path):
    def get_layer_totals() -> list[tuple]:
        totals = {
            name: metrics
            for name, *metrics in collect_sorted_tuples(pipeline.control_totals())
        }
        return [
            totals["ventas_raw"][0],
            totals["ventas_limpias"][0],
            totals["kpis_globales"][1],
        ]

    pipeline = LakehousePipeline(str(tmp_path / "in"), warehouse)
    write_sales_csv(tmp_path / "in" / "mayo.csv", [raw_sale(1)])
    pipeline.run()
    write_sales_csv(tmp_path / "in" / "junio.csv", [raw_sale(2, unidades="500")])

    failing_pipeline = replace(
        pipeline,
        clean=lambda raw_df: clean_sales(raw_df).where(
            assert_true(col("total_gtq") < 100).isNull()
        ),
    )
    with pytest.raises(StageFailedError) as exc_info:
        failing_pipeline.run()
    assert (exc_info.value.stage, exc_info.value.skipped) == (
        "silver",
        ("gold", "report"),
    )
    assert get_layer_totals() == [2, 1, 20.0]

    pipeline.run(["silver", "gold"])
    assert get_layer_totals() == [2, 2, 5020.0]


def test_appends_evolve_bronze_table_schema(spark, warehouse, tmp_path):
    table = warehouse.table("t")
    for index, csv_text in enumerate(["id,caja\n1,7\n", "Caja,id\n8,2\n"]):
        (tmp_path / f"{index}.csv").write_text(csv_text)
        append_with_schema_evolution(
            CsvFiles.open(spark, str(tmp_path / f"{index}.csv")), table
        )
    assert collect_sorted_tuples(table.read(), "id", "caja", "Caja_") == [
        ("1", "7", None),
        ("2", None, "8"),
    ]
