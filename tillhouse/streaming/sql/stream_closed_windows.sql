WITH events AS (FROM eventos_caja)
SELECT ventana_inicio, ventana_fin, pais, count(id_transaccion) AS transacciones,
       $reported_revenue AS ingresos_gtq
FROM ($sliding_windows)
WHERE ventana_fin <= (SELECT max(evento_ts) FROM events) - INTERVAL 20 SECOND
GROUP BY ALL
