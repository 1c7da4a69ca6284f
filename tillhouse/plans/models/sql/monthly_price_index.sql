SELECT mes, categoria, sum(importe)::DOUBLE AS ingresos_gtq, sum(unidades * base)::DOUBLE AS valor_base_gtq,
       100 * ingresos_gtq / valor_base_gtq AS indice,
       sum(if(precio < base, unidades, 0))::BIGINT AS unidades_rebajadas
FROM ($listed_sales) GROUP BY mes, categoria
