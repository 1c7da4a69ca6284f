WITH events AS (SELECT *, time_bucket(INTERVAL 1 HOUR, recibido_ts) AS entrega FROM eventos_caja),
deliveries AS (
    SELECT entrega,
           max(max(evento_ts)) OVER (ORDER BY entrega ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS visto
    FROM events GROUP BY entrega
)
SELECT ventana_inicio, count(id_transaccion) AS transacciones, $reported_revenue AS ingresos_gtq
FROM ($sliding_windows) JOIN deliveries USING (entrega)
WHERE (visto IS NULL OR ventana_fin > visto - INTERVAL 20 SECOND)
  AND ventana_fin <= (SELECT max(evento_ts) FROM events) - INTERVAL 20 SECOND
GROUP BY ALL
