SELECT producto, categoria, sum(unidades)::BIGINT AS unidades_vendidas, sum(total_gtq)::DOUBLE AS ingresos_gtq
FROM ($clean_sales) GROUP BY ALL
ORDER BY ingresos_gtq DESC, producto NULLS FIRST, categoria NULLS FIRST
LIMIT 10
