WITH changes AS ($usable_changes),
versions AS (
    SELECT id_transaccion, 0 AS version, NULL::TIMESTAMPTZ AS valido_desde, false AS anulada, fecha_compra,
           importe
    FROM ($archived_sales) SEMI JOIN changes USING (id_transaccion)
    UNION ALL
    SELECT id_transaccion,
           row_number() OVER (PARTITION BY id_transaccion ORDER BY cambio_ts, id_cambio)::INTEGER,
           cambio_ts, anulada, fecha_compra, importe
    FROM changes
)
SELECT id_transaccion, version, valido_desde,
       lead(valido_desde) OVER (PARTITION BY id_transaccion ORDER BY version) AS valido_hasta,
       anulada, if(anulada, NULL, fecha_compra) AS fecha_compra,
       if(anulada, NULL, importe)::DOUBLE AS total_gtq
FROM versions
