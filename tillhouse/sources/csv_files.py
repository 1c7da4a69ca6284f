"""CSV reading and writing, with columns resolved by header name.

Spark's CSV reader applies one schema to all files by position, skips blank lines and keeps no line numbers.
Incoming files have different headers and are audited line by line, so they are loaded as a table of lines
instead: ``archivo`` (file), ``linea`` (line number) and ``texto``. Lines are parsed without a shuffle, and
large files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.folders import Folder
from tillhouse.functions.cells import parse_cell, split_cells
from tillhouse.operators.frames import union_all
from tillhouse.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
)

# Comma-delimited, with quotes escaped by doubling and no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_BYTES_PER_BROADCAST = 32 << 20


@dataclass(frozen=True)
class CsvFiles:
    """A set of UTF-8 CSV files, each with its own header. Multiline fields are not supported.

    ``headers`` has one materialized row per file: ``archivo``, ``linea_cabecera``, the header text ``cabecera``
    and its column names ``nombres``. Headers are broadcast-joined to the lines to avoid shuffling the text.
    ``shares`` is the number of hash buckets they are split into to keep each broadcast small.
    """

    lines: DataFrame
    headers: DataFrame
    shares: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, numbered: bool = False) -> CsvFiles:
        """Load CSV files from a path (file, directory or glob), or from a ``.parquet`` table of lines.

        Set ``numbered`` to add line numbers to raw files for auditing. It is opt-in because it copies the data.
        """
        if path.endswith(".parquet"):
            return cls.from_lines(spark.read.schema(schemas.FILE_LINES).parquet(path))
        text = with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
        return cls.from_lines(number_lines(text)) if numbered else cls.from_text(text)

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> CsvFiles:
        """Build from a table of lines. Line numbers may start at any value and have gaps.

        Each file's first line number is computed before any text is read, so the header lookup can skip most
        of the table.
        """
        starts_df, (max_start_line,) = materialize_with_metrics(
            lines_df.groupBy("archivo").agg(F.min("linea").alias("linea")),
            F.max("linea"),
        )
        candidates_df = lines_df.where(col("linea") <= max_start_line)
        return cls(
            lines_df,
            *_materialize_headers(
                candidates_df.join(starts_df, ["archivo", "linea"], "left_semi")
            ),
        )

    @classmethod
    def from_text(cls, text: DataFrame) -> CsvFiles:
        """Build from the output of ``with_file_metadata`` without copying it. All line numbers are null.

        The header is the first line of a file's first block. Later scans filter it out by its text, so any
        data lines identical to the header are counted and restored.
        """
        first_block_df = text.where(col("bloque") == 0).withColumn(
            "serie", monotonically_increasing_id()
        )
        null_line = lit(None).cast("long").alias("linea")
        first_lines_df = first_block_df.groupBy("archivo").agg(
            null_line, min_by("texto", "serie").alias("texto")
        )
        headers_df, num_buckets = _materialize_headers(first_lines_df)
        lines_df = _with_headers(
            text, headers_df.select("archivo", "cabecera"), num_buckets
        )
        is_header = col("texto") == col("cabecera")
        duplicates_df = (
            lines_df.where(is_header)
            .groupBy("archivo", "texto")
            .count()
            .where(col("count") > 1)
        )
        restored_df = duplicates_df.withColumn(
            "copia", explode(sequence(lit(2), "count"))
        )
        body = union_all(
            df.select("archivo", null_line, "texto")
            for df in (lines_df.where(~is_header), restored_df)
        )
        return cls(body, headers_df, num_buckets)

    def where(self, condition: Column) -> CsvFiles:
        """Filter the files by a condition on ``archivo``."""
        return CsvFiles(
            self.lines.where(condition), self.headers.where(condition), self.shares
        )

    def body(self) -> DataFrame:
        """Return every line after the header, with its fields (``celdas``) and column names (``nombres``)."""
        return self._after(self.headers)

    def rows(self, columns: Mapping[str, str]) -> DataFrame:
        """Parse each non-empty data line into string columns; empty and missing fields become null.

        ``columns`` maps output column names to header names. ``archivo`` is appended as the last column.
        """
        positions = array(
            *(
                array_position("nombres", name).cast("int") - 1
                for name in columns.values()
            )
        )
        positions_df = self.headers.select(
            "archivo", "linea_cabecera", positions.alias("lugares")
        )
        parsed_cols = [
            parse_cell(get("celdas", col("lugares")[index])).alias(name)
            for index, name in enumerate(columns)
        ]
        return (
            self._after(positions_df)
            .where(col("texto") != "")
            .select(*parsed_cols, "archivo")
        )

    def _after(self, headers_df: DataFrame) -> DataFrame:
        lines_df = _with_headers(self.lines, headers_df, self.shares)
        is_data_line = col("linea").isNull() | (col("linea") > col("linea_cabecera"))
        return lines_df.where(is_data_line).withColumn("celdas", split_cells("texto"))


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a batch or streaming text scan."""
    return text.select(
        col("_metadata.file_path").alias("archivo"),
        col("_metadata.file_block_start").alias("bloque"),
        col("value").alias("texto"),
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Add line numbers to the output of ``with_file_metadata`` without shuffling each file to one partition.

    A task reads a block in order, so its lines get consecutive ids, and the line counts of the preceding
    blocks give the offset. The ids are not stable across scans, so the lines are materialized first.
    """
    scanned_df = materialize(text.withColumn("serie", monotonically_increasing_id()))
    blocks_df = scanned_df.groupBy("archivo", "bloque").agg(
        count("*").alias("lineas"), F.max("serie").alias("ultima")
    )
    cumulative_lines = F.sum("lineas").over(
        Window.partitionBy("archivo").orderBy("bloque")
    )
    offsets_df = materialize(
        blocks_df.withColumn("ajuste", cumulative_lines - col("ultima"))
    )
    lines_df = scanned_df.join(offsets_df, ["archivo", "bloque"]).withColumn(
        "linea", col("serie") + col("ajuste")
    )
    return lines_df.select(*schemas.FILE_LINES.names)


def _materialize_headers(first_lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Parse each file's first line and return the materialized headers and the number of broadcast buckets."""
    headers_df = first_lines_df.withColumnsRenamed(
        {"linea": "linea_cabecera", "texto": "cabecera"}
    )
    size_expr = F.sum(octet_length("archivo") + octet_length("cabecera"))
    df, (total_bytes,) = materialize_with_metrics(
        headers_df.withColumn("nombres", split_cells("cabecera")), size_expr
    )
    return df, 1 + (total_bytes or 0) // _HEADER_BYTES_PER_BROADCAST


def _with_headers(
    lines_df: DataFrame, headers_df: DataFrame, num_buckets: int
) -> DataFrame:
    if num_buckets == 1:
        return lines_df.join(broadcast(headers_df), "archivo")
    filters = [
        pmod(xxhash64("archivo"), lit(num_buckets)) == bucket
        for bucket in range(num_buckets)
    ]
    return union_all(
        lines_df.where(cond).join(broadcast(headers_df.where(cond)), "archivo")
        for cond in filters
    )


def read_uniform_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read files with identical headers using Spark's CSV reader; a header mismatch is an error.

    This takes a single pass, or two with ``infer_types``.
    """
    return spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(
        path, inferSchema=infer_types
    )


def write_report(rows: DataFrame, path: str) -> None:
    """Write an aggregate as a single CSV file under ``path``. The input must have exactly one partition.

    The file is staged and replaces the previous report only after the write completes.
    """
    folder = Folder(rows.sparkSession, path)
    with scratch_scope():
        staging_dir = scratch_folder(rows.sparkSession, beside=folder) / "rows"
        rows.write.options(**_CSV_OPTIONS).csv(staging_dir.path)
        (part_file,) = (name for name in staging_dir.names() if name.endswith(".csv"))
        (staging_dir / part_file).move_over(_report_file(folder))


def _report_file(folder: Folder) -> Folder:
    return folder / f"{folder.hadoop_path.getName()}.csv"


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report written by ``write_report``."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        _report_file(Folder(spark, path)).path, schema=schema
    )
