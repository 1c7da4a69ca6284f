SELECT tabla,
       row_number() OVER (PARTITION BY tabla ORDER BY ventana_inicio DESC, ingresos_gtq DESC NULLS LAST,
                                                      pais NULLS FIRST, categoria NULLS FIRST)::INTEGER
                                                          AS puesto,
       * EXCLUDE (tabla)
FROM (SELECT 'KPI_Global' AS tabla, * FROM ($stream_kpi_global)
      UNION ALL BY NAME SELECT 'KPI_Pais' AS tabla, * FROM ($stream_kpi_country)
      UNION ALL BY NAME SELECT 'KPI_Categoria' AS tabla, * FROM ($stream_kpi_category))
QUALIFY puesto <= if(tabla = 'KPI_Global', 5, 10)
