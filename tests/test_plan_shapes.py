"""Test physical plan properties that affect scalability but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.support import (
    append_rows,
    assert_matches_sql,
    raw_sale,
    make_sale,
    sending,
    settings,
    collect_sorted_tuples,
)
from tillhouse.operators.components import large_star, small_star
from tillhouse.plans.lakehouse.gold import BY_CHANNEL, TOP_PRODUCTS
from tillhouse.plans.lakehouse.silver import clean_sales, load_silver, silver_table
from tillhouse.plans.quality.master_data import product_name_matching
from tillhouse.plans.quality.reconciliation import batch_stream_reconciliation
from tillhouse.plans.reports.customers import channel_transitions
from tillhouse.plans.reports.revenue import cube_sales, sales_cube
from tillhouse.registry import expected_sql
from tillhouse.sources.datasets import ARCHIVE, RAW_EXPORT, TILL_EVENTS, TOPIC_MESSAGES
from tillhouse.streaming.kpis import KPI_COUNTRY, parse_kpi_events


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_sales_shuffles_once_after_partial_deduplication(spark, tables):
    post_shuffle, pre_shuffle = get_executed_plan(
        clean_sales(RAW_EXPORT.read(spark, tables["sf0.001"]))
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert pre_shuffle.count("RLIKE") == 3 and "RLIKE" not in post_shuffle


def test_gold_prunes_columns_and_silver_prunes_partitions_by_quarter(
    spark, tables, warehouse
):
    load_silver(clean_sales(RAW_EXPORT.read(spark, tables["sf0.001"])), warehouse)
    silver_df = silver_table(warehouse).read()
    columns = "id_transaccion:bigint,unidades:int,canal_venta:string,total_gtq:double"
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(BY_CHANNEL(silver_df))
    assert "TakeOrderedAndProject" in get_executed_plan(TOP_PRODUCTS(silver_df))
    assert re.search(
        r"PartitionFilters: \[[^\]]*trimestre",
        get_executed_plan(silver_df.where("trimestre = 2")),
    )


def test_messages_are_parsed_once_with_unused_fields_pruned(spark, tables):
    plan = get_executed_plan(
        KPI_COUNTRY.compute(
            parse_kpi_events(TOPIC_MESSAGES.read(spark, tables["sf0.001"]), "pais")
        )
    )
    assert plan.count("from_json") == 1
    assert "producto" not in plan


def test_cube_expands_rows_only_after_customer_shuffle(spark, tables):
    after_expansion, _ = get_executed_plan(sales_cube(spark, tables["sf0.001"])).split(
        "Generate"
    )
    (shuffle,) = re.findall(r"Exchange .*", after_expansion)
    assert "id_cliente" not in shuffle


@pytest.mark.parametrize("count", [5_000_000, 50_000_000])
def test_cube_bounds_customers_per_partition_as_input_grows(spark, count):
    columns = {name: lit(value) for name, value in make_sale(1).items()} | {
        "id_cliente": col("id")
    }
    plan = get_executed_plan(cube_sales(spark.range(count).withColumns(columns)))
    num_partitions, shuffle_origin = re.search(
        r"Exchange hashpartitioning\(id_cliente#\w+, (\d+)\), (\w+)", plan
    ).groups()
    assert count / int(num_partitions) < 150_000
    assert (
        shuffle_origin == "REPARTITION_BY_NUM"
    ), "adaptive execution would merge the tasks again"


def test_cube_counts_distinct_customers_across_partitions(spark, tmp_path):
    sales = [
        make_sale(
            n,
            id_cliente=n % 7 or None,
            pais=["Norte", "Sur", None][n % 3],
            categoria=["Despensa", None][n % 2],
        )
        for n in range(60)
    ]
    data_dir = append_rows(tmp_path, ARCHIVE, sales)
    cube_df = cube_sales(ARCHIVE.read(spark, data_dir), sales_per_task=2)
    assert_matches_sql(cube_df, expected_sql("sales_cube"), data_dir)


def test_reconciliation_shuffles_each_side_by_id_once(spark, tables):
    assert (
        get_executed_plan(batch_stream_reconciliation(spark, tables["sf0.001"])).count(
            "hashpartitioning(id_transaccion"
        )
        == 2
    )


def test_reconciliation_filters_export_before_shuffle_without_missing_duplicates(
    spark, tmp_path
):
    dates_by_id = {
        1: ["2025-04-01"],
        2: ["2025-03-01", " 2025-04-01"],
        3: ["2025-03-01"],
    }
    append_rows(
        tmp_path,
        RAW_EXPORT,
        [
            raw_sale(n, fecha_compra=day)
            for n, dates in dates_by_id.items()
            for day in dates
        ],
    )
    result_df = batch_stream_reconciliation(
        spark, append_rows(tmp_path, TILL_EVENTS, [sending(1), sending(2)])
    )
    pre_shuffle_semi_join_pattern = r"WindowGroupLimit [^\n]* Partial((?!Exchange).)*BroadcastHashJoin [^\n]* LeftSemi"
    assert re.search(
        pre_shuffle_semi_join_pattern, get_executed_plan(result_df), re.DOTALL
    )
    assert collect_sorted_tuples(result_df, "estado", "ventas") == [
        ("match", 1),
        ("stream_only", 1),
    ]


def test_null_filters_are_pushed_down_to_scan(spark, tables):
    assert (
        "PushedFilters: [IsNotNull(id_cliente), IsNotNull(canal_venta)]"
        in get_executed_plan(channel_transitions(spark, tables["sf0.001"]))
    )


def test_name_matching_uses_equi_join(spark, tables):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        get_executed_plan(product_name_matching(spark, tables["sf0.001"])),
    )


@pytest.mark.parametrize("step", [large_star, small_star])
def test_edges_are_salted_or_aggregated_before_shuffle(spark, step):
    edges_df = spark.range(100).selectExpr("100 + id % 3 AS child", "id % 7 AS parent")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = re.findall(r"Exchange (.*)\n(.*)", get_executed_plan(step(edges_df)))
    assert shuffles and all(
        "_salt" in partitioning or "HashAggregate" in child_node
        for partitioning, child_node in shuffles
    )
