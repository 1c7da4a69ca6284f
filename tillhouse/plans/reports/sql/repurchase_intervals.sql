SELECT producto, count(*) AS intervalos, count(DISTINCT id_cliente) AS clientes, avg(dias) AS media_dias,
       list(dias ORDER BY dias)[ceil(0.5 * count(*))::BIGINT] AS mediana_dias,
       list(dias ORDER BY dias)[ceil(0.9 * count(*))::BIGINT] AS p90_dias
FROM (
    SELECT *, (fecha_compra - lag(fecha_compra) OVER (PARTITION BY id_cliente, producto ORDER BY fecha_compra)
              )::INTEGER AS dias
    FROM ventas_historial WHERE id_cliente IS NOT NULL AND producto IS NOT NULL
)
WHERE dias > 0 GROUP BY producto
