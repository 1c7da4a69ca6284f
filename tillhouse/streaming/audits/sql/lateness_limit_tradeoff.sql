WITH events AS (
    SELECT *, max(evento_ts) OVER (ORDER BY time_bucket(INTERVAL 10 SECOND, recibido_ts)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 20 SECOND PRECEDING) AS visto
    FROM eventos_caja
),
judged AS (
    SELECT limite_s, id_envio, total_gtq,
           count(*) FILTER (ventana_fin <= visto - to_seconds(limite_s)) AS cerradas
    FROM (SELECT *, unnest([0, 10, 20, 60, 300, 900, 3600]) AS limite_s FROM ($sliding_windows))
    GROUP BY ALL
)
SELECT limite_s, count(*) AS eventos, count(*) FILTER (cerradas > 0) AS afectados,
       count(*) FILTER (cerradas = 3) AS perdidos,
       coalesce(sum(total_gtq::DECIMAL(18, 2)) FILTER (cerradas = 3), 0)::DOUBLE AS ingresos_perdidos_gtq
FROM judged GROUP BY ALL
