"""Data quality checks on incoming CSV files, run before they are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from tillhouse.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, parse_date
from tillhouse.operators.frames import evaluate_once
from tillhouse.registry import job
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.datasets import CSV_DELIVERIES
from tillhouse.sources.tables import Warehouse

_LINE_STATUS_COLUMNS = {
    "vacias": "empty",
    "cortas": "short",
    "largas": "long",
    "correctas": "correct",
}
# Column types from narrowest to widest, mapped to the cell types that each can hold.
_CELL_TYPES_BY_COLUMN_TYPE = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "huge", "decimal"),
    "date": ("date",),
}


def classify_lines(files: CsvFiles) -> DataFrame:
    """Classify each data line as empty, short, long or correct in the ``forma`` column."""
    lines_df = evaluate_once(files.body(), {"sobran": size("celdas") - size("nombres")})
    width_diff = col("sobran")
    status = (
        when(col("texto") == "", "empty")
        .when(width_diff < 0, "short")
        .when(width_diff > 0, "long")
    )
    return lines_df.select(
        "archivo", "linea", "texto", status.otherwise("correct").alias("forma")
    )


def find_malformed_lines(files: CsvFiles) -> DataFrame:
    """Return the lines that have fewer or more cells than their header."""
    return classify_lines(files).where(col("forma").isin("short", "long"))


def audit_files(files: CsvFiles) -> DataFrame:
    """Return each file's header column count and its line counts by status."""
    line_counts = (
        classify_lines(files)
        .groupBy("archivo")
        .agg(
            count("*").alias("lineas"),
            *(
                count_if(col("forma") == status).alias(name)
                for name, status in _LINE_STATUS_COLUMNS.items()
            ),
        )
    )
    column_counts = files.headers.select("archivo", size("nombres").alias("columnas"))
    return column_counts.join(line_counts, "archivo", "left").fillna(0)


@job
def csv_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each file's lines by status, and quarantine malformed lines with their file and line number."""
    files = CsvFiles.from_lines(CSV_DELIVERIES.read(spark, data_dir))
    Warehouse(spark, out_dir).table("quarantine/lineas_csv").replace(
        find_malformed_lines(files)
    )
    return audit_files(files)


def _infer_cell_type(value: Column) -> Column:
    """Return ``int``, ``bigint``, ``huge``, ``decimal``, ``date`` or ``text``, or null for an empty cell."""
    integer_type = (
        when(value.try_cast("int").isNotNull(), "int")
        .when(value.try_cast("long").isNotNull(), "bigint")
        .otherwise("huge")
    )
    # Numbers and dates start with a sign or a digit, so most text short-circuits on its first character.
    return (
        when(value == "", None)
        .when((value < "+") | (value >= ":"), "text")
        .when(value.rlike(INTEGER_PATTERN), integer_type)
        .when(value.rlike(DECIMAL_PATTERN), "decimal")
        .when(parse_date(value).isNotNull(), "date")
        .otherwise("text")
    )


def _narrowest_column_type(cell_type: Column) -> Column:
    """Return an aggregate expression for the narrowest column type that holds every observed cell type."""
    candidates = [
        when(bool_and(cell_type.isin(*types)), name)
        for name, types in _CELL_TYPES_BY_COLUMN_TYPE.items()
    ]
    return coalesce(*candidates, lit("string"))


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its cells by type.

    Cells are not trimmed, so a padded number is text. Empty and missing cells are ignored.
    """
    type_counts = (
        files.body()
        .select("archivo", posexplode_outer("celdas").alias("lugar", "valor"))
        .groupBy("archivo", "lugar", _infer_cell_type(col("valor")).alias("clase"))
        .count()
    )

    def count_cells(*cell_types: str) -> Column:
        return F.sum(when(col("clase").isin(*cell_types), col("count")).otherwise(0))

    return (
        files.headers.select("archivo", posexplode("nombres").alias("lugar", "columna"))
        .join(type_counts, ["archivo", "lugar"], "left")
        .groupBy("archivo", "columna")
        .agg(
            _narrowest_column_type(col("clase")).alias("tipo"),
            count_cells("int", "bigint", "huge").alias("enteros"),
            count_cells("decimal").alias("decimales"),
            count_cells("date").alias("fechas"),
            count_cells("text").alias("otros"),
        )
    )


@job
def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file, with the supporting cell counts by type."""
    return infer_column_types(CsvFiles.from_lines(CSV_DELIVERIES.read(spark, data_dir)))
