"""Gold layer: definitions of the six analytical tables derived from cleaned sales.

Each table is aggregated from *facts*: rows with additive measures. The finest grain is one row per sale, but
any pre-aggregation that retains a table's dimensions gives the same result, so tables can share one scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, asc, coalesce, col, desc, lit

from tillhouse.functions.money import (
    AMOUNT_PARTS,
    AmountTotal,
    split_amount,
    rounded_mean,
)

_ADDITIVE_COLUMNS = ("lineas", "con_id", "unidades", *AMOUNT_PARTS)


def build_sale_facts(sales: DataFrame) -> DataFrame:
    """Convert silver rows to facts. Sales with a null ID count towards units and revenue but not transactions."""
    return sales.withColumns(
        {
            "lineas": lit(1),
            "con_id": col("id_transaccion").isNotNull().cast("int"),
            **split_amount("total_gtq"),
        }
    )


def summarise_facts(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pre-aggregate the additive measures by the given dimensions."""
    return facts.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )


def _transaction_count() -> Column:
    return coalesce(F.sum("con_id"), lit(0))


def _total_units() -> Column:
    return F.sum("unidades")


def _total_revenue() -> Column:
    return AmountTotal.of_parts().amount()


def _mean_ticket() -> Column:
    return AmountTotal.of_parts().mean(F.sum("lineas"))


def _mean_units() -> Column:
    return rounded_mean(F.sum("unidades"), F.sum("lineas"))


@dataclass(frozen=True)
class GoldTableSpec:
    """Grouping keys, measures and sort order of a gold table.

    With ``approximate``, distinct counts are estimated with about 2% error, which avoids shuffling customer IDs.
    """

    name: str
    title: str
    keys: tuple[str, ...]
    measures: dict[str, Callable[[], Column]]
    distinct_counts: tuple[tuple[str, str], ...] = ()
    chronological: bool = False
    top: int | None = None
    approximate: bool = False

    @property
    def revenue_column(self) -> str:
        return next(
            name for name, measure in self.measures.items() if measure is _total_revenue
        )

    def order(self) -> list[Column]:
        """Return the sort order: chronological, or revenue descending with ties broken by ascending key."""
        key_order = [asc(key) for key in self.keys]
        return (
            key_order if self.chronological else [desc(self.revenue_column), *key_order]
        )

    def from_facts(self, facts: DataFrame) -> DataFrame:
        """Aggregate facts into this table's rows. Row order is not guaranteed."""
        count_distinct = (
            partial(approx_count_distinct, rsd=0.02)
            if self.approximate
            else F.count_distinct
        )
        aggregated = facts.groupBy(*self.keys).agg(
            *(measure().alias(name) for name, measure in self.measures.items()),
            *(
                count_distinct(column).alias(name)
                for name, column in self.distinct_counts
            ),
        )
        return (
            aggregated
            if self.top is None
            else aggregated.orderBy(*self.order()).limit(self.top)
        )

    def __call__(self, sales: DataFrame) -> DataFrame:
        """Build the sorted table from silver rows."""
        return self.from_facts(build_sale_facts(sales)).orderBy(*self.order())


GLOBAL_KPIS = GoldTableSpec(
    name="kpis_globales",
    title="Business at a glance",
    keys=(),
    measures={
        "total_transacciones": _transaction_count,
        "ingresos_totales_gtq": _total_revenue,
        "ticket_promedio_gtq": _mean_ticket,
        "unidades_promedio_por_compra": _mean_units,
    },
    # Stores are counted by name only; the store ranking distinguishes same-named stores by country.
    distinct_counts=(
        ("clientes_unicos", "id_cliente"),
        ("productos_en_catalogo", "producto"),
        ("sucursales_activas", "sucursal"),
    ),
)
BY_CATEGORY = GoldTableSpec(
    name="ventas_por_categoria",
    title="Sales by category",
    keys=("categoria",),
    measures={
        "transacciones": _transaction_count,
        "unidades_vendidas": _total_units,
        "ingresos_gtq": _total_revenue,
        "ticket_promedio_gtq": _mean_ticket,
    },
)
BY_COUNTRY = GoldTableSpec(
    name="ventas_por_pais",
    title="Sales by country",
    keys=("pais",),
    measures={"transacciones": _transaction_count, "ingresos_gtq": _total_revenue},
    distinct_counts=(("clientes_unicos", "id_cliente"),),
)
BY_QUARTER = GoldTableSpec(
    name="ventas_por_trimestre",
    title="Sales by quarter",
    keys=("anio", "trimestre"),
    measures={"transacciones": _transaction_count, "ingresos_gtq": _total_revenue},
    chronological=True,
)
TOP_PRODUCTS = GoldTableSpec(
    name="top10_productos",
    title="Best-selling products",
    keys=("producto", "categoria"),
    measures={"unidades_vendidas": _total_units, "ingresos_gtq": _total_revenue},
    top=10,
)
BY_CHANNEL = GoldTableSpec(
    name="ventas_por_canal",
    title="Sales by channel",
    keys=("canal_venta",),
    measures={
        "transacciones": _transaction_count,
        "ingresos_gtq": _total_revenue,
        "unidades_promedio": _mean_units,
    },
)

GOLD_TABLES = (
    GLOBAL_KPIS,
    BY_CATEGORY,
    BY_COUNTRY,
    BY_QUARTER,
    TOP_PRODUCTS,
    BY_CHANNEL,
)
