WITH RECURSIVE strong AS (SELECT * FROM ($recurring_pairs) WHERE cestas >= 0.05 * (con_a + con_b - cestas)),
links AS (SELECT producto_a AS producto, producto_b AS vecino FROM strong
    UNION ALL SELECT producto_b, producto_a FROM strong),
reach AS (
    SELECT DISTINCT producto, producto AS origen FROM ($basket_items)
    UNION SELECT vecino, origen FROM reach JOIN links USING (producto)
)
SELECT producto, min(origen) AS grupo, count(*) AS tamano,
       (SELECT count(*) FROM links WHERE links.producto = reach.producto) AS enlaces
FROM reach GROUP BY producto
