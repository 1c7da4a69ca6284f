"""Impute missing categories from product names. Training runs on distinct names, not individual sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ranking import keep_first
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE, CATALOGUE

# The spelling-based prediction outweighs a single, possibly wrong, label but not two matching labels.
_SPELLING_VOTE_WEIGHT = 1.5
# Confidence exponent that down-weights features shared by many categories, such as brands and sizes.
_AGREEMENT_POWER = 3


def _extract_name_features(column: str) -> Column:
    """Explode a product name into words and character 4-grams. Most 4-grams are unaffected by a typo."""
    text = concat(lit("  "), lower(column), lit(" "))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    ngrams = regexp_extract_all(text, lit("(?s)(?=(.{4}))."), 1)
    return explode(array_union(words, ngrams)).alias("rasgo")


def _confidence(key: str) -> Column:
    """Return a category's vote share per key, adding 1 to the denominator to down-weight low counts."""
    return col("votos") / (F.sum("votos").over(Window.partitionBy(key)) + 1)


def _select_top_category(votes: DataFrame) -> DataFrame:
    """Select each product's top-voted category. Totals are rounded so summation order cannot affect ties."""
    vote_totals = votes.groupBy("producto", "categoria").agg(
        F.sum("votos").alias("votos")
    )
    return keep_first(
        vote_totals, ["producto"], [desc(F.round("votos", 9)), "categoria"]
    ).drop("votos")


def predict_categories(
    product_names: DataFrame, labelled_sales: DataFrame
) -> DataFrame:
    """Predict ``categoria_predicha`` for each distinct ``producto`` from sales with noisy labels.

    A weighted vote combines the labels of the exact name with a spelling-based prediction. For the latter, each
    word or n-gram votes for the categories of the names containing it, weighted by how much their labels agree.
    Names with no matching features fall back to the most frequent category.
    """
    label_counts = materialize(
        filter_not_null(labelled_sales, "producto", "categoria")
        .groupBy("producto", "categoria")
        .agg(count("*").alias("votos"))
    )
    feature_votes = (
        label_counts.withColumn("votos", _confidence("producto"))
        .select("categoria", "votos", _extract_name_features("producto"))
        .groupBy("rasgo", "categoria")
        .agg(F.sum("votos").alias("votos"))
        .withColumn("votos", _confidence("rasgo") ** _AGREEMENT_POWER)
    )
    spelling_predictions = _select_top_category(
        product_names.select("producto", _extract_name_features("producto")).join(
            feature_votes, "rasgo"
        )
    )
    predictions = _select_top_category(
        label_counts.unionByName(
            spelling_predictions.withColumn("votos", lit(_SPELLING_VOTE_WEIGHT))
        )
    )
    ranked_categories = (
        label_counts.groupBy("categoria")
        .agg(F.sum("votos").alias("votos"))
        .orderBy(desc("votos"), "categoria")
    )
    return product_names.join(predictions, "producto", "left").select(
        "producto",
        coalesce(
            "categoria", ranked_categories.limit(1).select("categoria").scalar()
        ).alias("categoria_predicha"),
    )


def impute_categories(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Predict a category for each sale that has a product name but no category.

    The catalogue category is included for comparison only.
    """
    unlabelled_sales = filter_not_null(sales, "producto").where(
        col("categoria").isNull()
    )
    predictions = materialize(
        predict_categories(unlabelled_sales.select("producto").distinct(), sales)
    )
    catalogue_categories = catalogue.select(
        "producto", col("categoria").alias("categoria_catalogo")
    )
    return (
        unlabelled_sales.join(predictions, "producto")
        .join(catalogue_categories, "producto", "left")
        .select(
            "id_transaccion", "producto", "categoria_predicha", "categoria_catalogo"
        )
    )


@job
def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories in the sales archive, including for misspelt and unlisted products."""
    return impute_categories(
        ARCHIVE.read(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )
