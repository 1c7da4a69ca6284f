"""Deterministic stratified sampling of sales for auditors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64

from tillhouse.functions.money import from_cents, line_cents
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.quantiles import exact_percentiles, nearest_rank
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE

STRATUM_KEYS = ("pais", "categoria")


def draw_stratified_sample(
    sales: DataFrame, percent: int = 1, seed: int = 0
) -> DataFrame:
    """Sample exactly ``percent`` % of each stratum, rounded up, and add each row's sampling weight.

    The sales with the lowest seeded hashes of their unique ids are selected. The hash is one-to-one on 64-bit
    integers, so there are no ties. Each stratum's hash cutoff is computed first, so that only the sampled
    sales are ever shuffled.
    """
    hashed_df = sales.select(
        *STRATUM_KEYS,
        "id_transaccion",
        from_cents(line_cents()).alias("importe_gtq"),
        xxhash64(lit(seed), "id_transaccion").alias("suerte"),
    )
    sizes = hashed_df.groupBy(*STRATUM_KEYS).agg(count("*").alias("filas_estrato"))
    strata = materialize(
        null_safe_join(
            sizes,
            exact_percentiles(hashed_df, STRATUM_KEYS, "suerte", {"corte": percent}),
            STRATUM_KEYS,
        )
    )
    sampled_df = null_safe_join(hashed_df, strata, STRATUM_KEYS).where(
        col("suerte") <= col("corte")
    )
    stratum_size = col("filas_estrato")
    return (
        OrderedGroups.of(sampled_df, STRATUM_KEYS, ["id_transaccion"])
        .row_number("puesto")
        .rows()
        .select(
            *STRATUM_KEYS,
            "puesto",
            "id_transaccion",
            "importe_gtq",
            stratum_size,
            (stratum_size / nearest_rank(percent, stratum_size)).alias("peso"),
        )
    )


@job
def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample of every country and category, weighted for estimating revenue."""
    return draw_stratified_sample(ARCHIVE.read(spark, data_dir))
