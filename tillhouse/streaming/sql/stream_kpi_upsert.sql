WITH events AS (SELECT *, time_bucket(INTERVAL 1 HOUR, recibido_ts) AS entrega FROM eventos_caja)
SELECT ventana_inicio, categoria, count(id_transaccion) AS transacciones, $reported_revenue AS ingresos_gtq,
       count(DISTINCT entrega) AS revisiones, max(entrega) AS ultima_entrega
FROM ($sliding_windows) GROUP BY ALL
