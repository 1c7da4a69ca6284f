WITH events AS (SELECT *, $before_half_time AS antes FROM ($decoded_messages))
SELECT ventana_inicio, count(id_transaccion) AS transacciones,
       count(id_transaccion) FILTER (antes) AS transacciones_antes, $reported_revenue AS ingresos_gtq
FROM ($sliding_windows) GROUP BY ALL
