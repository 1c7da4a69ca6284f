SELECT 'global' AS kpi, ventana_inicio, NULL AS grupo, transacciones, ingresos_gtq FROM ($stream_kpi_global)
UNION ALL SELECT 'pais', * FROM ($stream_kpi_country)
UNION ALL SELECT 'categoria', * FROM ($stream_kpi_category)
