"""Schemas for all input feeds. Column names are the business's Spanish terms; see the README's glossary."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE_FIELDS = {
    "id_transaccion": LongType(),
    "fecha_compra": DateType(),
    "id_cliente": LongType(),
    "pais": StringType(),
    "sucursal": StringType(),
    "producto": StringType(),
    "categoria": StringType(),
    "unidades": IntegerType(),
    "precio_unitario_gtq": DoubleType(),
    "canal_venta": StringType(),
    "metodo_pago": StringType(),
}

# Till event payload fields that follow the transaction id and timestamp.
_EVENT_BODY_FIELDS = {
    "id_cliente": LongType(),
    "pais": StringType(),
    "sucursal": StringType(),
    "producto": StringType(),
    "categoria": StringType(),
    "unidades": IntegerType(),
    "precio_unitario_gtq": DoubleType(),
    "total_gtq": DoubleType(),
    "canal_venta": StringType(),
    "metodo_pago": StringType(),
}
_EVENT_FIELDS = {
    "id_transaccion": LongType(),
    "evento_ts": TimestampType(),
} | _EVENT_BODY_FIELDS

SALE_COLUMNS = tuple(_SALE_FIELDS)
EVENT_COLUMNS = tuple(_EVENT_FIELDS)

SALES = _schema(_SALE_FIELDS)
RAW_SALES = _schema(
    _SALE_FIELDS
    | dict.fromkeys(("fecha_compra", "unidades", "precio_unitario_gtq"), StringType())
)
SALE_CHANGES = _schema(
    {"id_cambio": LongType(), "cambio_ts": TimestampType(), "anulada": BooleanType()}
    | _SALE_FIELDS
    | {"motivo": StringType()}
)
FILE_LINES = _schema(
    {"archivo": StringType(), "linea": LongType(), "texto": StringType()}
)

RECEIVED_EVENTS = _schema(
    {"id_envio": LongType(), "recibido_ts": TimestampType()} | _EVENT_FIELDS
)
REVIEWS = _schema(
    {"id_envio": LongType(), "fecha_revision": DateType()}
    | _EVENT_FIELDS
    | {"fraude": BooleanType()}
)
EVENT_JSON = _schema(
    {"id_transaccion": LongType(), "timestamp": StringType()} | _EVENT_BODY_FIELDS
)
MESSAGES = _schema(
    {
        "particion": LongType(),
        "posicion": LongType(),
        "kafka_ts": TimestampType(),
        "valor": BinaryType(),
    }
)

PRODUCTS = _schema(
    {
        "producto": StringType(),
        "categoria": StringType(),
        "precio_base_gtq": DoubleType(),
    }
)
STORES = _schema({"codigo": StringType(), "pais": StringType(), "nombre": StringType()})
