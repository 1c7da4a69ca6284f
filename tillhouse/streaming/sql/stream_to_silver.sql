SELECT id_transaccion, make_timestamp(epoch_us(evento_ts))::DATE AS fecha_compra, id_cliente,
       array_to_string(trim(pais, ' ').split(' ').apply($title_case), ' ') AS pais,
       trim(sucursal, ' ') AS sucursal, trim(producto, ' ') AS producto,
       array_to_string(trim(categoria, ' ').split(' ').apply($title_case), ' ') AS categoria,
       unidades, precio_unitario_gtq, trim(canal_venta, ' ') AS canal_venta,
       trim(metodo_pago, ' ') AS metodo_pago,
       ($line_total)::DOUBLE AS total_gtq, year(fecha_compra)::INTEGER AS anio,
       quarter(fecha_compra)::INTEGER AS trimestre, month(fecha_compra)::INTEGER AS mes
FROM eventos_caja
WHERE id_transaccion IS NOT NULL AND evento_ts IS NOT NULL AND unidades > 0 AND precio_unitario_gtq > 0
QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY recibido_ts, id_envio) = 1
