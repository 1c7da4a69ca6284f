WITH items AS (SELECT *, count(*) OVER (PARTITION BY producto) AS cestas FROM ($basket_items))
SELECT a.producto AS producto_a, b.producto AS producto_b, count(*) AS cestas, a.cestas AS con_a,
       b.cestas AS con_b
FROM items AS a JOIN items AS b ON a.cesta = b.cesta AND a.producto < b.producto
GROUP BY ALL HAVING count(*) >= 3
