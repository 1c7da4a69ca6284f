FROM ($stream_kpi_category) WHERE categoria IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ventana_inicio ORDER BY ingresos_gtq DESC NULLS LAST, categoria) = 1
