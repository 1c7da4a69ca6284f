"""Input datasets, each a Parquet file or directory named ``<name>.parquet`` under the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.folders import Folder


@dataclass(frozen=True)
class Dataset:
    """An input dataset with an explicit schema, so no files are read for schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a stream: existing files first, then new files as they arrive."""
        return stream_parquet(Folder(spark, self.path(data_dir)), self.schema)


def stream_parquet(source: Folder, schema: StructType) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if not source.exists():
        raise FileNotFoundError(source.path)
    # Spark can stream from a single file only if its name is given as a glob pattern.
    parent, slash, name = source.path.rpartition("/")
    path = f"{parent}{slash}{{{name}}}" if source.is_file() else source.path
    return source.spark.readStream.schema(schema).parquet(path)


RAW_EXPORT = Dataset("ventas_crudas", schemas.RAW_SALES)
CSV_DELIVERIES = Dataset("ventas_csv", schemas.FILE_LINES)
ARCHIVE = Dataset("ventas_historial", schemas.SALES)
CHANGES = Dataset("ventas_cambios", schemas.SALE_CHANGES)
TILL_EVENTS = Dataset("eventos_caja", schemas.RECEIVED_EVENTS)
REVIEWED_EVENTS = Dataset("eventos_revisados", schemas.REVIEWS)
TOPIC_MESSAGES = Dataset("mensajes_topico", schemas.MESSAGES)
CATALOGUE = Dataset("catalogo_productos", schemas.PRODUCTS)
STORE_LIST = Dataset("sucursales", schemas.STORES)
