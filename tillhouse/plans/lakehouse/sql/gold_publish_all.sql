SELECT names.tabla, count(periodo) AS filas, count(periodo) AS filas_csv, sum(ingresos_gtq) AS ingresos_gtq
FROM (VALUES ('kpis_globales'), ('ventas_por_categoria'), ('ventas_por_pais'), ('ventas_por_trimestre'),
             ('top10_productos'), ('ventas_por_canal')) AS names (tabla)
LEFT JOIN ($gold_rows) USING (tabla)
GROUP BY ALL
