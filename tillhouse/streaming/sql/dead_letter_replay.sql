WITH events AS (
    SELECT * REPLACE (coalesce(evento_ts, kafka_ts) AS evento_ts), evento_ts IS NULL AS recuperado
    FROM ($decoded_messages) WHERE es_objeto
)
FROM ($global_window_kpis)
JOIN (SELECT ventana_inicio, count(*) FILTER (recuperado) AS recuperados FROM ($sliding_windows) GROUP BY ALL)
USING (ventana_inicio)
