SELECT year(fecha_compra)::INTEGER AS anio, quarter(fecha_compra)::INTEGER AS trimestre, categoria,
       count(*) FILTER (antes) AS transacciones_antes,
       sum(if(antes, unidades * precio_unitario_gtq::DECIMAL(18, 2), 0))::DOUBLE AS ingresos_antes_gtq,
       count(*) FILTER (NOT antes) AS transacciones,
       sum(if(antes, 0, unidades * precio_unitario_gtq::DECIMAL(18, 2)))::DOUBLE AS ingresos_gtq
FROM (SELECT *, true AS antes FROM ventas_historial
      UNION ALL BY NAME SELECT *, false AS antes FROM ($sales_upsert_changes))
GROUP BY ALL
