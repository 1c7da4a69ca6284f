SELECT grouping(pais, categoria, canal_venta, anio)::INTEGER AS nivel, pais, categoria, canal_venta, anio,
       count(*) AS transacciones, sum(unidades)::BIGINT AS unidades_vendidas,
       sum(importe)::DOUBLE AS ingresos_gtq,
       count(DISTINCT id_cliente) AS clientes_unicos
FROM ($archived_sales)
GROUP BY CUBE (pais, categoria, canal_venta, anio)
HAVING count(*) > 0
