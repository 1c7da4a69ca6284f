WITH fields AS (
    SELECT particion, posicion, kafka_ts, unnest(json_keys(mensaje)) AS clave,
           unnest(json_extract(mensaje, '$.*')) AS dato
    FROM ($decoded_messages) WHERE es_objeto
),
kinds AS (
    SELECT clave, kafka_ts, try_cast(dato::VARCHAR AS DOUBLE) AS numero,
           count(*) OVER (PARTITION BY particion, posicion, clave) > 1 AS repetida,
           CASE WHEN json_type(dato) LIKE '%BIGINT' AND try_cast(dato::VARCHAR AS BIGINT) IS NOT NULL
               THEN 'integer'
                WHEN json_type(dato) IN ('UBIGINT', 'DOUBLE') THEN 'decimal'
                WHEN json_type(dato) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(dato)) END AS tipo,
           CASE WHEN clave IN ('id_transaccion', 'id_cliente', 'unidades') THEN ['integer', 'null']
                WHEN clave IN ('precio_unitario_gtq', 'total_gtq') THEN ['integer', 'decimal', 'null']
                WHEN clave IN ('timestamp', 'pais', 'sucursal', 'producto', 'categoria', 'canal_venta',
                    'metodo_pago') THEN ['string', 'null'] END AS admitidos
    FROM fields
)
SELECT clave, tipo, count(*) AS veces, min(kafka_ts) AS desde, max(kafka_ts) AS hasta,
       CASE WHEN repetida THEN 'repeated_key'
            WHEN admitidos IS NULL THEN 'unknown_key'
            WHEN NOT list_contains(admitidos, tipo) THEN 'wrong_type'
            WHEN clave = 'unidades' AND numero NOT BETWEEN -2147483648 AND 2147483647 OR isinf(numero)
                THEN 'out_of_range'
            ELSE 'expected' END AS estado
FROM kinds GROUP BY ALL
