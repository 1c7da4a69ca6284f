-- Archived sales of listed products, under the catalogue's category, with exact prices.
SELECT *, precio_unitario_gtq::DECIMAL(18, 2) AS precio, precio_base_gtq::DECIMAL(18, 2) AS base
FROM (SELECT * EXCLUDE (categoria) FROM ($archived_sales)) JOIN catalogo_productos USING (producto)
