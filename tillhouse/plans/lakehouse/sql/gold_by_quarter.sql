SELECT anio, trimestre, count(id_transaccion) AS transacciones, sum(total_gtq)::DOUBLE AS ingresos_gtq
FROM ($clean_sales) GROUP BY ALL
