-- Every message with its text, whether that is a JSON object, and the event fields in it.
WITH objects AS (
    SELECT *, try(decode(valor)) AS mensaje,
           if(try(json_type(mensaje)) = 'OBJECT', mensaje, NULL)::JSON AS objeto
    FROM mensajes_topico
)
SELECT particion, posicion, kafka_ts, mensaje, objeto IS NOT NULL AS es_objeto,
       if(json_type(objeto, 'id_transaccion') LIKE '%BIGINT',
          try_cast(objeto ->> 'id_transaccion' AS BIGINT), NULL) AS id_transaccion,
       objeto ->> 'timestamp' AS "timestamp",
       if(json_type(objeto, 'id_cliente') LIKE '%BIGINT', try_cast(objeto ->> 'id_cliente' AS BIGINT), NULL)
           AS id_cliente,
       objeto ->> 'pais' AS pais, objeto ->> 'sucursal' AS sucursal,
       objeto ->> 'producto' AS producto, objeto ->> 'categoria' AS categoria,
       if(json_type(objeto, 'unidades') LIKE '%BIGINT', try_cast(objeto ->> 'unidades' AS INTEGER), NULL)
           AS unidades,
       if(json_type(objeto, 'precio_unitario_gtq') <> 'VARCHAR',
           try_cast(objeto ->> 'precio_unitario_gtq' AS DOUBLE), NULL)
           AS precio_unitario_gtq,
       if(json_type(objeto, 'total_gtq') <> 'VARCHAR', try_cast(objeto ->> 'total_gtq' AS DOUBLE), NULL)
           AS total_gtq,
       objeto ->> 'canal_venta' AS canal_venta, objeto ->> 'metodo_pago' AS metodo_pago,
       CASE WHEN "timestamp" SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
                THEN try_cast("timestamp" AS TIMESTAMPTZ)
            WHEN "timestamp" SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?'
                THEN try_cast("timestamp" || 'Z' AS TIMESTAMPTZ) END AS evento_ts
FROM objects
