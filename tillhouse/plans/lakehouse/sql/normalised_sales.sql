-- Every raw row, tidied and typed, with its first fault and the row as it came.
SELECT *, CASE WHEN fecha_compra IS NULL THEN 'bad_date'
               WHEN NOT coalesce(unidades > 0, false) THEN 'bad_units'
               WHEN NOT coalesce(precio_unitario_gtq > 0 AND isfinite(precio_unitario_gtq), false)
                   THEN 'bad_price' END AS motivo
FROM (
    SELECT id_transaccion,
           if(trim(fecha_compra, ' ') SIMILAR TO '\d{4}-\d\d-\d\d' AND trim(fecha_compra, ' ') >= '0001',
              try_cast(fecha_compra AS DATE), NULL) AS fecha_compra,
           id_cliente,
           array_to_string(trim(pais, ' ').split(' ').apply($title_case), ' ') AS pais,
           trim(sucursal, ' ') AS sucursal,
           trim(producto, ' ') AS producto,
           array_to_string(trim(categoria, ' ').split(' ').apply($title_case), ' ') AS categoria,
           if(trim(unidades, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)',
              try_cast(trunc(try_cast(unidades AS DECIMAL(38, 24))) AS INTEGER), NULL) AS unidades,
           if(trim(precio_unitario_gtq, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
              try_cast(precio_unitario_gtq AS DOUBLE), NULL) AS precio_unitario_gtq,
           trim(canal_venta, ' ') AS canal_venta,
           trim(metodo_pago, ' ') AS metodo_pago,
           original
    FROM ventas_crudas AS original
)
