WITH events AS ($decoded_messages)
SELECT ventana_inicio, categoria, count(id_transaccion) AS transacciones, $reported_revenue AS ingresos_gtq
FROM ($sliding_windows) GROUP BY ALL
