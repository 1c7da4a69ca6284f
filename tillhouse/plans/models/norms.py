"""Baselines of normal sales behaviour, and per-feature anomaly scores for events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    percentile,
    struct,
    substring_index,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.operators.frames import salted_lookup, filter_not_null
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Table, Warehouse

# Anomaly score columns, grouped by reported reason. A `_cadena` score uses the chain-wide baseline,
# while its unsuffixed counterpart uses the customer's own history.
ANOMALY_SCORE_GROUPS = {
    "producto": ("rareza_producto",),
    "precio": ("rareza_precio_bajo", "rareza_precio_alto", "rareza_precio_imposible"),
    "unidades": (
        "rareza_unidades_bajo",
        "rareza_unidades_alto",
        "rareza_unidades_imposible",
    ),
    "sucursal": ("rareza_pais", "rareza_sucursal", "rareza_sucursal_cadena"),
    "canal": ("rareza_canal", "rareza_canal_cadena"),
    "pago": ("rareza_pago", "rareza_pago_cadena"),
}
ANOMALY_SCORE_COLUMNS = [
    name for names in ANOMALY_SCORE_GROUPS.values() for name in names
]

# Source column of each numeric measure, and the minimum per-product standard deviation of its logarithm.
_MEASURES = {"precio": ("precio_unitario_gtq", 0.05), "unidades": ("unidades", 0.5)}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Pseudo-count of purchases used to smooth each customer's behaviour towards the average customer.
_PRIOR_SALES = 5
# Fixed anomaly scores, in nats, for an unseen product and for a non-positive price or quantity.
_UNSEEN_PRODUCT_SCORE = 3.0
_INVALID_VALUE_SCORE = 10.0
_UNKNOWN_COUNTRY = "pais:?"


def _behaviour_feature(feature: str, *columns: str) -> Column:
    """Build a ``feature:value`` key from trimmed, lower-cased columns; null if any of them is null."""
    parts = (concat(lit(":"), lower(trim(name))) for name in columns)
    return concat(lit(feature), *parts)


def _behaviour_features(
    country_col: str = "pais", store_col: str = "sucursal"
) -> dict[str, Column]:
    columns = {
        "pais": [country_col],
        "sucursal": [country_col, store_col],
        "canal": ["canal_venta"],
        "pago": ["metodo_pago"],
    }
    return {
        feature: _behaviour_feature(feature, *names)
        for feature, names in columns.items()
    }


def _product_key() -> Column:
    return lower(trim("producto")).alias("articulo")


@dataclass(frozen=True)
class SaleBaselines:
    """Baselines for product price and quantity, and for chain-wide and per-customer store, channel and payment use."""

    products: Table
    chain: Table
    customers: Table

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> SaleBaselines:
        table_names = ("normas_producto", "habitos_cadena", "habitos_cliente")
        return cls(*(warehouse.table(f"models/{name}") for name in table_names))

    def learn(self, sales: DataFrame) -> None:
        """Fit and overwrite the baselines. Product baselines use quartiles to be robust to past data errors."""
        self.products.replace(
            sales.groupBy(_product_key()).agg(
                *(
                    percentile(F.round(log(column), 2), [0.25, 0.5, 0.75]).alias(
                        f"cuartiles_{measure}"
                    )
                    for measure, (column, _) in _MEASURES.items()
                )
            )
        )
        usage_counts = materialize(
            sales.select(
                "id_cliente",
                explode(array(*_behaviour_features().values())).alias("habito"),
            )
            .groupBy("id_cliente", "habito")
            .agg(count("*").alias("usos"))
        )
        sale_count = F.sum("usos") / len(_behaviour_features())
        max_usage_count = F.max("usos").over(
            Window.partitionBy(substring_index("habito", ":", 1))
        )
        self.chain.replace(
            filter_not_null(usage_counts, "habito")
            .groupBy("habito")
            .agg(F.sum("usos").alias("usos"))
            .withColumn("cuota", col("usos") / usage_counts.agg(sale_count).scalar())
            .withColumn("rareza", log((max_usage_count + 1) / (col("usos") + 1)))
        )
        # Number of purchases an average customer would need to match this customer's count for a feature value.
        equivalent_sales = when(
            col("habito").isNotNull(), struct("habito", col("usos") / col("cuota"))
        )
        self.customers.replace(
            filter_not_null(usage_counts, "id_cliente")
            .join(self.chain.read().select("habito", "cuota"), "habito", "left")
            .groupBy("id_cliente")
            .agg(
                sale_count.alias("compras"),
                map_from_entries(collect_list(equivalent_sales)).alias("habitos"),
            )
        )

    def surprises(self, events: DataFrame, stores: DataFrame) -> DataFrame:
        """Add ``ANOMALY_SCORE_COLUMNS`` to each event: negative log-likelihood ratios, where 0 means no anomaly.

        Missing values score 0. A store, channel or payment method absent from the archive scores higher than
        any known one, regardless of the customer. ``stores`` maps the store codes sent by tills to the names
        used in the archive.
        """
        store_lookup = stores.select(
            "codigo", col("pais").alias("pais_listado"), "nombre"
        )
        features = _behaviour_features("pais_listado", "nombre")
        features["sucursal"] = coalesce(
            features["sucursal"], _behaviour_feature("codigo", "sucursal")
        )
        enriched_df = events.join(
            store_lookup, trim("sucursal") == col("codigo"), "left"
        )
        features_df = enriched_df.withColumns(
            {f"habito_{feature}": value for feature, value in features.items()}
        )
        scored_df = self._against_product(
            self._against_customer(self._against_chain(features_df))
        )
        return scored_df.select(
            *events.columns,
            *(zeroifnull(name).alias(name) for name in ANOMALY_SCORE_COLUMNS),
        )

    def _against_chain(self, sales: DataFrame) -> DataFrame:
        """Add chain-wide anomaly scores for store, channel and payment. Unseen stores get an unknown country."""
        chain_baseline = self.chain.read()
        score_columns = {
            feature: f"rareza_{feature}_cadena"
            for feature in ("sucursal", "canal", "pago")
        }
        for feature, name in score_columns.items():
            sales = sales.join(
                chain_baseline.select("habito", "rareza").toDF(
                    f"habito_{feature}", name
                ),
                f"habito_{feature}",
                "left",
            )
        is_unseen_store = (
            col("habito_sucursal").isNotNull() & col(score_columns["sucursal"]).isNull()
        )
        sales = sales.withColumn(
            "habito_pais",
            when(is_unseen_store, _UNKNOWN_COUNTRY).otherwise(col("habito_pais")),
        )
        unseen_score = chain_baseline.agg(log1p(F.max("usos"))).scalar()
        return sales.withColumns(
            {
                name: when(
                    col(f"habito_{feature}").isNotNull(), coalesce(name, unseen_score)
                )
                for feature, name in score_columns.items()
            }
        )

    def _against_customer(self, sales: DataFrame) -> DataFrame:
        """Add customer-level anomaly scores, computed once per customer and combination of feature values."""
        lookup_key = struct(
            "id_cliente",
            *(
                col(f"habito_{feature}").alias(feature)
                for feature in _behaviour_features()
            ),
        )
        keyed_sales = sales.withColumn("visita", lookup_key)
        scores = (
            keyed_sales.select("id_cliente", "visita")
            .distinct()
            .join(self.customers.read(), "id_cliente")
            .select(
                "visita",
                *(
                    _behaviour_anomaly_score(col("visita")[feature]).alias(
                        f"rareza_{feature}"
                    )
                    for feature in _behaviour_features()
                ),
            )
        )
        return salted_lookup(keyed_sales, scores, "visita", spread_by="id_envio")

    def _against_product(self, sales: DataFrame) -> DataFrame:
        """Add anomaly scores for the product, price and quantity."""
        is_unseen_product = (
            col("cuartiles_precio").isNull() & col("producto").isNotNull()
        )
        return (
            sales.select("*", _product_key())
            .join(self.products.read(), "articulo", "left")
            .withColumn(
                "rareza_producto", when(is_unseen_product, _UNSEEN_PRODUCT_SCORE)
            )
            .withColumns(
                _numeric_anomaly_scores("precio") | _numeric_anomaly_scores("unidades")
            )
        )


def _numeric_anomaly_scores(measure: str) -> dict[str, Column]:
    """Score the log of a price or quantity under a heavy-tailed Student's t-distribution (4 degrees of freedom)."""
    column, min_stddev = _MEASURES[measure]
    q1, median, q3 = (col(f"cuartiles_{measure}")[i] for i in range(3))
    z_score = (log(column) - median) / greatest(
        (q3 - q1) / _NORMAL_IQR, lit(min_stddev)
    )
    anomaly_score = 2.5 * log1p(z_score**2 / 4)
    return {
        f"rareza_{measure}_bajo": when(z_score < 0, anomaly_score),
        f"rareza_{measure}_alto": when(z_score > 0, anomaly_score),
        f"rareza_{measure}_imposible": when(col(column) <= 0, _INVALID_VALUE_SCORE),
    }


def _behaviour_anomaly_score(feature_value: Column) -> Column:
    """Score how much less likely a feature value is for this customer than on average; 0 if it is more likely."""
    equivalent_sales = coalesce(try_element_at("habitos", feature_value), lit(0.0))
    likelihood_ratio = (col("compras") + _PRIOR_SALES) / (
        equivalent_sales + _PRIOR_SALES
    )
    return when(feature_value.isNotNull(), log(greatest(likelihood_ratio, lit(1.0))))
