WITH days AS (
    SELECT id_cliente, fecha_compra, canal_venta FROM ($archived_sales)
    WHERE id_cliente IS NOT NULL AND canal_venta IS NOT NULL GROUP BY id_cliente, fecha_compra, canal_venta
    QUALIFY row_number() OVER (PARTITION BY id_cliente, fecha_compra
                               ORDER BY sum(importe) DESC, canal_venta) = 1
)
SELECT canal_origen, canal_venta AS canal_destino, count(*) AS transiciones,
       count(DISTINCT id_cliente) AS clientes,
       count(*) / sum(count(*)) OVER (PARTITION BY canal_origen) AS probabilidad
FROM (SELECT *, lag(canal_venta) OVER (PARTITION BY id_cliente ORDER BY fecha_compra) AS canal_origen
    FROM days)
WHERE canal_origen IS NOT NULL GROUP BY canal_origen, canal_venta
