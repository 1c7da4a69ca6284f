SELECT categoria, count(id_transaccion) AS transacciones, sum(unidades)::BIGINT AS unidades_vendidas,
       sum(total_gtq)::DOUBLE AS ingresos_gtq,
       ((sum(total_gtq) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS ticket_promedio_gtq
FROM ($clean_sales) GROUP BY ALL
