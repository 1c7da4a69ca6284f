SELECT id_transaccion, producto, precio_unitario_gtq, precio_base_gtq,
       precio_unitario_gtq / precio_base_gtq - 1 AS desviacion,
       (unidades * (precio - base))::DOUBLE AS impacto_gtq
FROM ($listed_sales)
WHERE precio NOT BETWEEN round(base * 0.85, 2) AND round(base * 1.15, 2)
