WITH minutes AS (
    SELECT listed.pais, time_bucket(INTERVAL 1 MINUTE, evento_ts) AS minuto,
           coalesce(sum(total_gtq::DECIMAL(18, 2)), 0) AS ingresos
    FROM eventos_caja JOIN sucursales AS listed ON codigo = trim(sucursal, ' ')
    WHERE evento_ts IS NOT NULL GROUP BY ALL
)
SELECT now.pais, now.minuto, now.ingresos::DOUBLE AS ingresos_gtq,
       (sum(past.ingresos) * 0.1)::DOUBLE AS base_gtq
FROM minutes AS now
JOIN minutes AS past ON past.pais = now.pais AND past.minuto < now.minuto
    AND past.minuto >= now.minuto - INTERVAL 10 MINUTE
GROUP BY now.pais, now.minuto, now.ingresos
HAVING sum(past.ingresos) > 0 AND now.ingresos > sum(past.ingresos) * 0.2
