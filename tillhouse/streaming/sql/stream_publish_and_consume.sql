WITH events AS (FROM eventos_caja) FROM ($global_window_kpis)
