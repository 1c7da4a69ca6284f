"""Bronze layer: raw sales records, stored exactly as received."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from tillhouse.operators.frames import empty_dataframe
from tillhouse.registry import job
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.datasets import CSV_DELIVERIES
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

BRONZE_TABLE_NAME = "ventas_raw"
_HEADER_METADATA_KEY = "cabecera"


def bronze_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's raw sales table."""
    return warehouse.table(f"bronze/{BRONZE_TABLE_NAME}")


def extract_sale_columns(files: CsvFiles) -> DataFrame:
    """Extract the sale columns as strings by header name, along with each row's source file."""
    return files.rows({name: name for name in SALE_COLUMNS})


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` and apply ``extract_sale_columns``."""
    return extract_sale_columns(CsvFiles.open(spark, path))


def load_bronze(raw_sales: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the bronze table with the sale columns of ``raw_sales`` and return the ingested row count."""
    table = bronze_table(warehouse)
    row_count = table.replace(raw_sales.select(*SALE_COLUMNS))
    log.info("ingested %d rows into %s", row_count, table.folder.path)
    return row_count


@job
def bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into bronze without trimming, casting, filtering or deduplicating."""
    warehouse = Warehouse(spark, out_dir)
    load_bronze(read_deliveries(spark, CSV_DELIVERIES.path(data_dir)), warehouse)
    return bronze_table(warehouse).read()


def summarise_headers(files: CsvFiles) -> DataFrame:
    """Return each header name with the first file it appears in and the number of files that contain it."""
    return (
        files.headers.select("archivo", explode("nombres").alias("columna"))
        .groupBy("columna")
        .agg(F.min("archivo").alias("primer_archivo"), count("*").alias("archivos"))
    )


def get_header_mapping(table: Table) -> dict[str, str]:
    """Map each column to its source CSV header for a table written by ``append_with_schema_evolution``."""
    fields = table.read().schema if table.exists() else []
    return {
        field.name: field.metadata.get(_HEADER_METADATA_KEY, field.name)
        for field in fields
    }


def append_with_schema_evolution(files: CsvFiles, table: Table) -> None:
    """Append files to a table in filename order, adding a string column for each new header name.

    Files are batched until the next one that introduces a column, so the number of writes is bounded by
    the number of columns regardless of the file count.
    """
    header_mapping = get_header_mapping(table)
    schema_changes = (
        summarise_headers(files)
        .groupBy("primer_archivo")
        .agg(sort_array(collect_list("columna")))
        .collect()
    )
    schema_changes.sort()
    for index, (first_file, headers) in enumerate(schema_changes):
        for header in headers:
            if header not in header_mapping.values():
                header_mapping[
                    _unique_column_name(header, ["archivo", *header_mapping])
                ] = header
        batch = files.where(col("archivo") >= first_file)
        if index + 1 < len(schema_changes):
            batch = batch.where(
                col("archivo") < schema_changes[index + 1].primer_archivo
            )
        columns_with_metadata = [
            col(column).alias(column, metadata={_HEADER_METADATA_KEY: header})
            for column, header in header_mapping.items()
        ]
        table.append(batch.rows(header_mapping).select(*columns_with_metadata))


def _unique_column_name(header: str, existing_names: list[str]) -> str:
    """Convert a CSV header to a valid, unique column name.

    Unlike headers, table column names cannot contain arbitrary characters or differ only in case.
    """
    name = re.sub(r"\W", "_", header) or "_"
    while name.lower() in {existing.lower() for existing in existing_names}:
        name += "_"
    return name


def profile_column_completeness(table: Table) -> DataFrame:
    """Return non-null and null counts for each column, identified by its source header name."""
    counts = [
        struct(
            lit(header).alias("columna"),
            count(column).alias("con_valor"),
            (count("*") - count(column)).alias("nulos"),
        )
        for column, header in get_header_mapping(table).items()
    ]
    if not counts:
        return empty_dataframe(
            table.spark, "columna string, con_valor long, nulos long"
        )
    return table.read().agg(array(*counts).alias("columnas")).select(inline("columnas"))


@job
def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV files with schema evolution, and report each column's first appearance and completeness."""
    files = CsvFiles.from_lines(CSV_DELIVERIES.read(spark, data_dir))
    table = Warehouse(spark, out_dir).table("bronze/ventas_completas")
    if table.exists():
        # Truncate first: as with the other ingest jobs, every run is a full reload.
        table.replace(table.read().limit(0))
    append_with_schema_evolution(files, table)
    return summarise_headers(files).join(profile_column_completeness(table), "columna")
