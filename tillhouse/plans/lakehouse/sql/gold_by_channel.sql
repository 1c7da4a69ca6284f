SELECT canal_venta, count(id_transaccion) AS transacciones, sum(total_gtq)::DOUBLE AS ingresos_gtq,
       (sum(unidades) * 200 + count(*)) // (2 * count(*)) / 100 AS unidades_promedio
FROM ($clean_sales) GROUP BY ALL
