SELECT sucursal, envios, retrasos[ceil(0.50 * envios)::BIGINT] AS p50_us,
       retrasos[ceil(0.95 * envios)::BIGINT] AS p95_us, retrasos[ceil(0.99 * envios)::BIGINT] AS p99_us,
       retrasos[-1] AS max_us, tardios, adelantados
FROM (
    SELECT trim(sucursal, ' ') AS sucursal, count(*) AS envios, list(retraso ORDER BY retraso) AS retrasos,
           count(*) FILTER (retraso > 20000000) AS tardios, count(*) FILTER (retraso < 0) AS adelantados
    FROM (SELECT sucursal, epoch_us(recibido_ts) - epoch_us(evento_ts) AS retraso FROM eventos_caja)
    WHERE retraso IS NOT NULL GROUP BY ALL
)
