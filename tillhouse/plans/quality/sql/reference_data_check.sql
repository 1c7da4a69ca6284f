WITH sales AS ($archived_sales)
SELECT id_transaccion, 'unknown_product' AS regla, producto AS valor, importe::DOUBLE AS importe_gtq
FROM sales ANTI JOIN catalogo_productos USING (producto) WHERE producto IS NOT NULL
UNION ALL
SELECT id_transaccion, 'wrong_category', sales.categoria, importe::DOUBLE
FROM sales JOIN catalogo_productos AS listed USING (producto) WHERE sales.categoria <> listed.categoria
UNION ALL
SELECT id_transaccion, 'unknown_store', sucursal, importe::DOUBLE
FROM sales ANTI JOIN sucursales ON sales.pais = sucursales.pais AND sucursal = nombre
WHERE pais IS NOT NULL AND sucursal IS NOT NULL
