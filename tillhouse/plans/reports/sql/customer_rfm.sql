SELECT id_cliente, recencia_dias, frecuencia, gasto::DOUBLE AS gasto_gtq,
       (1 + 5 * (rank() OVER (ORDER BY recencia_dias DESC) - 1) // count(*) OVER ())::INTEGER AS r,
       (1 + 5 * (rank() OVER (ORDER BY frecuencia) - 1) // count(*) OVER ())::INTEGER AS f,
       (1 + 5 * (rank() OVER (ORDER BY gasto) - 1) // count(*) OVER ())::INTEGER AS m
FROM (
    SELECT id_cliente, ((SELECT max(fecha_compra) FROM ventas_historial) - max(fecha_compra))::INTEGER
               AS recencia_dias,
           count(DISTINCT fecha_compra) AS frecuencia, sum(importe) AS gasto
    FROM ($archived_sales) WHERE id_cliente IS NOT NULL GROUP BY id_cliente
)
