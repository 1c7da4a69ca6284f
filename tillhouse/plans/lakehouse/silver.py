"""Silver: normalised, typed and validated sales, one row per transaction."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, month, trim, when
from pyspark.sql.types import StringType

from tillhouse.functions.clock import quarter_columns
from tillhouse.functions.money import line_total
from tillhouse.functions.text import (
    parse_date,
    parse_id,
    parse_price,
    parse_units,
    title_case,
)
from tillhouse.operators.frames import evaluate_once
from tillhouse.operators.ranking import keep_first
from tillhouse.operators.repeats import build_duplicate_key_filter
from tillhouse.registry import job
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.datasets import RAW_EXPORT
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

SILVER_TABLE_NAME = "ventas_limpias"

# Normalisation function for each text column.
_TEXT_NORMALISERS = {
    "pais": title_case,
    "sucursal": trim,
    "producto": trim,
    "categoria": title_case,
    "canal_venta": trim,
    "metodo_pago": trim,
}

# Validation rules in reporting order: (column, parser, rejection reason if parsing fails).
_VALIDATION_RULES = (
    ("fecha_compra", parse_date, "bad_date"),
    ("unidades", parse_units, "bad_units"),
    ("precio_unitario_gtq", parse_price, "bad_price"),
)


def normalise_text_columns(rows: DataFrame) -> DataFrame:
    """Trim the sales text columns and title-case country and category, skipping any absent columns."""
    return rows.withColumns(
        {
            name: normaliser(name)
            for name, normaliser in _TEXT_NORMALISERS.items()
            if name in rows.columns
        }
    )


def _with_parsed_columns(raw: DataFrame, prefix: str = "") -> DataFrame:
    """Add parsed date, units and price columns. Values that fail validation become null."""
    return evaluate_once(
        raw,
        {
            prefix + name: parse(trim(col(name).cast("string")))
            for name, parse, _ in _VALIDATION_RULES
        },
    )


def first_failed_rule(prefix: str = "") -> Column:
    """Return the rejection reason for the first rule a normalised row fails, or null if it is valid."""
    return coalesce(
        *(
            when(col(prefix + name).isNull(), reason)
            for name, _, reason in _VALIDATION_RULES
        )
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first rejection reason as ``motivo``."""
    validated_df = _with_parsed_columns(raw, "leido_").select(
        *raw.columns, first_failed_rule("leido_").alias("motivo")
    )
    return validated_df.where(col("motivo").isNotNull())


def _parse_id_column(raw: DataFrame, name: str) -> Column:
    return (
        parse_id(trim(name))
        if raw.schema[name].dataType == StringType()
        else col(name).cast("long")
    )


def normalise(raw: DataFrame) -> DataFrame:
    """Normalise and cast all raw rows, including invalid ones. Input columns may be strings or already typed."""
    id_columns = {
        name: _parse_id_column(raw, name) for name in ("id_transaccion", "id_cliente")
    }
    return (
        normalise_text_columns(_with_parsed_columns(raw))
        .withColumns(id_columns)
        .select(*SALE_COLUMNS)
    )


def build_duplicate_id_filter(raw: DataFrame) -> Column:
    """Build a predicate matching normalised rows whose transaction id may be duplicated in ``raw``.

    It can give false positives but no false negatives. The ids are scanned eagerly.
    """
    return build_duplicate_key_filter(
        raw.select(_parse_id_column(raw, "id_transaccion").alias("id_transaccion")),
        "id_transaccion",
    )


def with_total_and_calendar(sales: DataFrame) -> DataFrame:
    """Add the line total and the year, quarter and month of the sale."""
    return sales.withColumns(
        {"total_gtq": line_total(), **quarter_columns(), "mes": month("fecha_compra")}
    )


def clean_sales(raw: DataFrame, screen_ids: bool = False) -> DataFrame:
    """Normalise, validate and deduplicate raw sales into silver rows.

    Validation runs before deduplication, so an invalid duplicate never replaces a valid row. For each id, the
    valid row that sorts first is kept, so the result is independent of input order. Null ids form one group.

    ``screen_ids`` gives the same result but shuffles only rows whose id may be duplicated. It scans ``raw`` twice,
    plus once more for the ids, so it suits a persisted table with few duplicates.
    """
    valid_df = normalise(raw).where(first_failed_rule().isNull())
    if not screen_ids:
        return with_total_and_calendar(keep_first(valid_df, ["id_transaccion"]))
    is_possible_duplicate = build_duplicate_id_filter(raw)
    deduplicated_df = keep_first(
        valid_df.where(is_possible_duplicate), ["id_transaccion"]
    )
    return with_total_and_calendar(
        valid_df.where(~is_possible_duplicate).unionByName(deduplicated_df)
    )


def silver_table(warehouse: Warehouse) -> Table:
    """Return the silver sales table, partitioned by year and quarter to allow partition pruning."""
    return warehouse.table(
        f"silver/{SILVER_TABLE_NAME}", partition_by=("anio", "trimestre")
    )


def load_silver(sales: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the silver table with clean sales and return the row count."""
    table = silver_table(warehouse)
    row_count = table.replace(sales)
    log.info("stored %d clean rows in %s", row_count, table.folder.path)
    return row_count


def build_silver_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, screen_ids: bool = False
) -> Warehouse:
    """Create a warehouse and load its silver table from the raw export, which serves as the bronze layer."""
    warehouse = Warehouse(spark, out_dir)
    load_silver(clean_sales(RAW_EXPORT.read(spark, data_dir), screen_ids), warehouse)
    return warehouse


@job
def silver_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw export into the silver table."""
    return silver_table(build_silver_warehouse(spark, data_dir, out_dir)).read()
