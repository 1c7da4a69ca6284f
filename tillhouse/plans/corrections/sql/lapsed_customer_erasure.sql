WITH stored AS (
    SELECT 'ventas_historial' AS tabla, id_cliente, fecha_compra FROM ventas_historial
    UNION ALL SELECT 'ventas_raw', id_cliente, NULL FROM ventas_crudas
    UNION ALL SELECT 'ventas_limpias', id_cliente, fecha_compra FROM ($clean_sales)
), active AS (
    SELECT DISTINCT id_cliente AS kept FROM stored WHERE fecha_compra >= DATE '2024-04-01'
)
SELECT names.tabla, count(stored.tabla) AS filas, count(id_cliente) - count(kept) AS filas_cambiadas,
       count(DISTINCT id_cliente) AS clientes_antes, count(DISTINCT kept) AS clientes
FROM (VALUES ('ventas_historial'), ('ventas_raw'), ('ventas_limpias')) AS names (tabla)
LEFT JOIN stored ON stored.tabla = names.tabla
LEFT JOIN active ON kept = id_cliente
GROUP BY names.tabla
