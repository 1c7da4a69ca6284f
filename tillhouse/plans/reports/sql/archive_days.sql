SELECT unnest(generate_series(min(fecha_compra), max(fecha_compra), INTERVAL 1 DAY))::DATE AS fecha
FROM ventas_historial
