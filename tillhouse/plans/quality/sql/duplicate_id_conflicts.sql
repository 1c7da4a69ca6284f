WITH valid AS (
    SELECT id_transaccion, count(*) AS validas,
           count(DISTINCT (fecha_compra, id_cliente, pais, sucursal, producto, categoria, unidades,
                           precio_unitario_gtq, canal_venta, metodo_pago)) AS versiones,
           min($line_total)::DOUBLE AS total_min_gtq, max($line_total)::DOUBLE AS total_max_gtq
    FROM ($normalised_sales) WHERE motivo IS NULL GROUP BY ALL
)
SELECT * FROM (SELECT id_transaccion, count(*) AS copias FROM ventas_crudas GROUP BY ALL)
JOIN valid USING (id_transaccion)
WHERE versiones > 1
