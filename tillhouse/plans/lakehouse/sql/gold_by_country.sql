SELECT pais, count(id_transaccion) AS transacciones, sum(total_gtq)::DOUBLE AS ingresos_gtq,
       count(DISTINCT id_cliente) AS clientes_unicos
FROM ($clean_sales) GROUP BY ALL
