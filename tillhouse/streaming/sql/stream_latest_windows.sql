SELECT row_number() OVER (ORDER BY ventana_inicio DESC)::INTEGER AS puesto, * EXCLUDE (ticket_promedio_gtq)
FROM ($stream_kpi_global) QUALIFY puesto <= 5
