-- The keys and revenue of every row of the six gold tables.
SELECT 'kpis_globales' AS tabla, NULL AS clave, NULL AS subclave, ingresos_totales_gtq AS ingresos_gtq,
       0 AS periodo
FROM ($gold_global_kpis)
UNION ALL SELECT 'ventas_por_categoria', categoria, NULL, ingresos_gtq, 0 FROM ($gold_by_category)
UNION ALL SELECT 'ventas_por_pais', pais, NULL, ingresos_gtq, 0 FROM ($gold_by_country)
UNION ALL SELECT 'ventas_por_canal', canal_venta, NULL, ingresos_gtq, 0 FROM ($gold_by_channel)
UNION ALL SELECT 'top10_productos', producto, categoria, ingresos_gtq, 0 FROM ($gold_top_products)
UNION ALL SELECT 'ventas_por_trimestre', anio::VARCHAR, trimestre::VARCHAR, ingresos_gtq, anio * 4 + trimestre
FROM ($gold_by_quarter)
