"""Helpers for building small inputs and comparing results."""

import csv
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import SALE_COLUMNS
from tillhouse.session import build_session
from tillhouse.sources import datasets

DATASETS = [
    value for value in vars(datasets).values() if isinstance(value, datasets.Dataset)
]
NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)


def build_local_session(base_dir: Path) -> SparkSession:
    spark = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def seconds_after_noon(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def make_sale(id_transaccion: int | None, **changes) -> dict:
    """Build a typed sale record, overriding the default column values with `changes`."""
    return {
        "id_transaccion": id_transaccion,
        "fecha_compra": date(2024, 5, 17),
        "id_cliente": 7,
        "pais": "Norte",
        "sucursal": "Centro",
        "producto": "Arroz",
        "categoria": "Despensa",
        "unidades": 2,
        "precio_unitario_gtq": 10.0,
        "canal_venta": "Tienda",
        "metodo_pago": "Contado",
    } | changes


def raw_sale(id_transaccion: int | None, **changes) -> dict:
    """Build the default sale in raw export format, with date, units and price as strings."""
    return (
        make_sale(
            id_transaccion,
            fecha_compra="2024-05-17",
            unidades="2",
            precio_unitario_gtq="10",
        )
        | changes
    )


def sending(id_envio: int, seconds: float = 0, **changes) -> dict:
    """Build a till event for the default sale, with event and arrival times `seconds` after `NOON`."""
    event = make_sale(
        id_envio,
        sucursal="N1",
        id_envio=id_envio,
        evento_ts=seconds_after_noon(seconds),
        recibido_ts=seconds_after_noon(seconds),
        total_gtq=20.0,
    )
    del event["fecha_compra"]
    return event | changes


def make_change(
    id_cambio: int, id_transaccion: int | None, hour: int = 0, **changes
) -> dict:
    """Build a change record containing the full corrected sale."""
    return (
        make_sale(
            id_transaccion,
            id_cambio=id_cambio,
            cambio_ts=seconds_after_noon(3600 * hour),
            anulada=False,
            motivo="precio",
        )
        | changes
    )


def make_file_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"archivo": file_name, "linea": line_number, "texto": text}
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_rows(
    data_dir: Path, dataset: datasets.Dataset, rows: Iterable[Mapping | tuple]
) -> str:
    """Append rows to a dataset under `data_dir` as a new Parquet file, and return `data_dir`."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(dataset.schema, rows),
        dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def write_sales_csv(path: Path, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, SALE_COLUMNS)
        writer.writeheader()
        writer.writerows(rows)


def list_parquet_files(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every Parquet file under a directory."""
    return {(path, path.stat().st_mtime_ns) for path in directory.rglob("*.parquet")}


def grouped(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups: dict[Hashable, list[dict]] = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view named after each dataset in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for dataset in DATASETS:
        path = Path(dataset.path(data_dir))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(dataset.name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and floating-point noise."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.columns == relation.columns
    actual = collect_sorted_tuples(df)
    expected = sorted(relation.fetchall(), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (False,)
            if value is None
            else (True, round(value, 7) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
    return left == right
