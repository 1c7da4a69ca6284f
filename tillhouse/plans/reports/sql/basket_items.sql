SELECT DISTINCT (id_cliente, fecha_compra, pais, sucursal) AS cesta, producto
FROM ventas_historial
WHERE id_cliente IS NOT NULL AND pais IS NOT NULL AND sucursal IS NOT NULL AND producto IS NOT NULL
