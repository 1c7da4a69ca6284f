SELECT DISTINCT a.id_transaccion AS id_primera, a.evento_ts AS ts_primera,
       b.id_transaccion AS id_segunda, b.evento_ts AS ts_segunda, id_cliente, sucursal, producto, total_gtq
FROM eventos_caja AS a JOIN eventos_caja AS b USING (id_cliente, sucursal, producto, total_gtq)
WHERE total_gtq > 0 AND a.id_transaccion <> b.id_transaccion
  AND (a.evento_ts, a.id_transaccion) < (b.evento_ts, b.id_transaccion)
  AND b.evento_ts <= a.evento_ts + INTERVAL 60 SECOND
