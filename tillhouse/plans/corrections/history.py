"""Version history (SCD Type 2) for auditing corrected sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.corrections.changes import (
    CHANGE_ORDER,
    corrected_value_columns,
    filter_valid_changes,
)
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE, CHANGES


def build_sale_history(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each corrected sale with its validity interval.

    The archived sale, if any, is version 0. Valid changes follow in order, with duplicate deliveries removed.
    """
    valid_changes = filter_valid_changes(changes).select(
        "id_transaccion", *CHANGE_ORDER, "anulada", *corrected_value_columns()
    )
    ordered_changes = OrderedGroups.of(
        valid_changes.distinct(), ["id_transaccion"], CHANGE_ORDER
    )
    corrected_versions = (
        ordered_changes.row_number("version")
        .next_value("valido_hasta", col("cambio_ts"))
        .rows()
    )

    first_changes = (
        ordered_changes.rows()
        .groupBy("id_transaccion")
        .agg(F.min("cambio_ts").alias("valido_hasta"))
    )
    original_versions = (
        archive.join(first_changes, "id_transaccion")
        .withColumns({"version": lit(0), "anulada": lit(False)})
        .select(
            "id_transaccion",
            "version",
            "valido_hasta",
            "anulada",
            *corrected_value_columns()
        )
    )
    return original_versions.unionByName(
        corrected_versions, allowMissingColumns=True
    ).select(
        "id_transaccion",
        col("version").cast("int"),
        col("cambio_ts").alias("valido_desde"),
        "valido_hasta",
        "anulada",
        "fecha_compra",
        "total_gtq",
    )


@job
def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each corrected sale."""
    return build_sale_history(
        ARCHIVE.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )
