WITH RECURSIVE items AS ($basket_items),
total AS (SELECT count(DISTINCT cesta) AS n FROM items),
occurrences AS (
    SELECT cesta, [producto] AS productos FROM items
    UNION ALL
    SELECT cesta, list_append(productos, producto)
    FROM occurrences JOIN items USING (cesta) WHERE producto > productos[-1]
    QUALIFY count(*) OVER (PARTITION BY productos, producto) >= greatest(3, (SELECT n * 0.005 FROM total))
)
SELECT productos, len(productos)::INTEGER AS tamano, count(*) AS cestas,
       count(*) / (SELECT n FROM total) AS soporte
FROM occurrences WHERE len(productos) > 1 GROUP BY productos
