WITH breaks AS (
    SELECT *, evento_ts > lag(evento_ts) OVER (PARTITION BY id_cliente ORDER BY evento_ts) + INTERVAL 5 MINUTE
               AS corta
    FROM eventos_caja WHERE evento_ts IS NOT NULL AND id_cliente IS NOT NULL
)
SELECT id_cliente, min(evento_ts) AS inicio, max(evento_ts) AS fin, count(*) AS eventos,
       count(id_transaccion) AS transacciones, $reported_revenue AS ingresos_gtq
FROM (SELECT *, count(*) FILTER (corta) OVER (PARTITION BY id_cliente ORDER BY evento_ts) AS sesion
    FROM breaks)
GROUP BY id_cliente, sesion
