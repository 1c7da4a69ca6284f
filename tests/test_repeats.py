"""Test that prefiltering for duplicate IDs avoids shuffling the remaining rows without changing results."""

from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    append_rows,
    assert_matches_sql,
    make_dataframe,
    raw_sale,
    settings,
    collect_sorted_tuples,
)
from tillhouse.operators.repeats import build_duplicate_key_filter
from tillhouse.plans.lakehouse import silver
from tillhouse.plans.lakehouse.silver import clean_sales, load_silver
from tillhouse.plans.quality.cleaning import (
    find_conflicting_duplicates,
    duplicate_id_conflicts,
    silver_load_audit,
)
from tillhouse.registry import expected_sql
from tillhouse.schemas import RAW_SALES, SALE_COLUMNS
from tillhouse.sources.datasets import RAW_EXPORT

BLOOM_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"
BLOOM_FILTER_SIZES = pytest.mark.parametrize(
    "bits", ["65536", "256", "8"], ids=["roomy", "crowded", "too small"]
)
STRING_SALES_SCHEMA = ", ".join(f"{name} string" for name in SALE_COLUMNS)


def count_shuffled_wide_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the records written by shuffles that include the `producto` column."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        shuffles_wide_rows = (
            node_type == "ShuffleExchangeExec"
            and "producto" in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_wide_rows
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def few_resent(tmp_path):
    """Write 2,000 sales plus ten duplicates with a different unit count."""
    raw_rows = [raw_sale(n) for n in range(2000)] + [
        raw_sale(n, unidades="3") for n in range(10)
    ]
    return append_rows(tmp_path, RAW_EXPORT, raw_rows)


@pytest.fixture
def jumbled(tmp_path):
    """Lone, repeated and null ids over three files. The faults are made up for the test."""
    choice = Random(1).choice
    overrides = [
        {},
        {"pais": " norte "},
        {"pais": None},
        {"producto": None},
        {"unidades": "03"},
        {"unidades": "dos"},
    ]
    for file_index in range(3):
        ids = [
            *range(100 + file_index, 1000, 3),
            *(choice([None, *range(40)]) for _ in range(60)),
        ]
        append_rows(
            tmp_path,
            RAW_EXPORT,
            [
                *(raw_sale(n, **choice(overrides)) for n in ids),
                dict.fromkeys(SALE_COLUMNS),
            ],
        )
    return str(tmp_path)


def test_duplicate_key_filter_matches_all_duplicates_with_few_false_positives(spark):
    duplicate_keys = [None, -(2**63), 2**63 - 1, *range(100)]
    df = make_dataframe(
        spark,
        "k long",
        [(k,) for k in [*duplicate_keys, *range(100, 5000), *duplicate_keys]],
    )
    matched_keys = {
        k
        for (k,) in collect_sorted_tuples(df.where(build_duplicate_key_filter(df, "k")))
    }
    assert matched_keys >= set(duplicate_keys) and len(matched_keys) < 250


def test_duplicate_key_filter_matches_all_keys_when_over_capacity(spark):
    df = spark.range(1100).selectExpr("id % 1000 AS k")
    with settings(spark, {BLOOM_MAX_BITS_CONF: "256"}):
        assert df.where(build_duplicate_key_filter(df, "k")).count() == 1100


def test_silver_load_audit_shuffles_and_sorts_only_duplicate_ids(
    spark, few_resent, monkeypatch
):
    load_metrics = []

    def load_silver_spy(sales, warehouse):
        load_metrics.append(
            (
                count_shuffled_wide_rows(sales),
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )
        )
        return load_silver(sales, warehouse)

    monkeypatch.setattr(silver, "load_silver", load_silver_spy)
    assert collect_sorted_tuples(silver_load_audit(spark, few_resent)) == [
        ("Norte", 2010, 0, 0, 0, 10, 2000)
    ]
    ((shuffled_row_count, max_concurrent_writers),) = load_metrics
    assert 10 <= shuffled_row_count < 100 and max_concurrent_writers > 1


@BLOOM_FILTER_SIZES
def test_prefilter_preserves_silver_output_with_nulls_and_duplicates(
    spark, jumbled, bits
):
    raw_df = RAW_EXPORT.read(spark, jumbled)
    with settings(spark, {BLOOM_MAX_BITS_CONF: bits}):
        assert collect_sorted_tuples(
            clean_sales(raw_df, screen_ids=True)
        ) == collect_sorted_tuples(clean_sales(raw_df))
        assert_matches_sql(
            silver_load_audit(spark, jumbled),
            expected_sql("silver_load_audit"),
            jumbled,
        )


@pytest.mark.parametrize(
    "ids", [[], [None], [None, 1, 2], [None, None], [5] * 50], ids=len
)
def test_prefilter_keeps_one_row_per_id_when_none_or_all_are_duplicates(spark, ids):
    sales_df = clean_sales(
        make_dataframe(spark, RAW_SALES, map(raw_sale, ids)), screen_ids=True
    )
    assert collect_sorted_tuples(sales_df, "id_transaccion") == [
        (n,) for n in dict.fromkeys(ids)
    ]


def test_prefilter_compares_string_ids_by_numeric_value(spark):
    raw_df = make_dataframe(
        spark,
        STRING_SALES_SCHEMA,
        [raw_sale(n, id_cliente="7") for n in ["7", " 07", "8", "siete", None]],
    )
    assert collect_sorted_tuples(
        clean_sales(raw_df, screen_ids=True), "id_transaccion"
    ) == [(None,), (7,), (8,)]


def test_conflict_detection_shuffles_only_duplicate_ids(spark, few_resent):
    conflicts_df = duplicate_id_conflicts(spark, few_resent)
    assert 20 <= count_shuffled_wide_rows(conflicts_df) < 100
    assert collect_sorted_tuples(conflicts_df) == [
        (n, 2, 2, 2, 20.0, 30.0) for n in range(10)
    ]


@BLOOM_FILTER_SIZES
def test_prefilter_preserves_all_conflicts_with_nulls_and_duplicates(
    spark, jumbled, bits
):
    with settings(spark, {BLOOM_MAX_BITS_CONF: bits}):
        assert_matches_sql(
            duplicate_id_conflicts(spark, jumbled),
            expected_sql("duplicate_id_conflicts"),
            jumbled,
        )


def test_conflict_detection_normalizes_ids_and_ignores_unparseable_ids(spark):
    units_by_id = {"7": "1", " 07": "2", "8": "3", "siete": "4", None: "5"}
    raw_df = make_dataframe(
        spark,
        STRING_SALES_SCHEMA,
        [
            raw_sale(n, id_cliente="7", unidades=units)
            for n, units in units_by_id.items()
        ],
    )
    assert collect_sorted_tuples(find_conflicting_duplicates(raw_df)) == [
        (7, 2, 2, 2, 10.0, 20.0)
    ]
