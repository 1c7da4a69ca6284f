WITH arrivals AS (SELECT codigo, recibido_ts
    FROM eventos_caja JOIN sucursales ON codigo = trim(sucursal, ' ')),
marks AS (
    FROM arrivals
    UNION SELECT codigo, (SELECT min(recibido_ts) FROM eventos_caja) FROM sucursales
    UNION SELECT codigo, (SELECT max(recibido_ts) FROM eventos_caja) FROM sucursales
)
SELECT codigo, recibido_ts AS desde,
       lead(recibido_ts) OVER (PARTITION BY codigo ORDER BY recibido_ts) AS hasta,
       coalesce(ultima <= recibido_ts, true) AS en_curso
FROM marks LEFT JOIN (SELECT codigo, max(recibido_ts) AS ultima FROM arrivals GROUP BY ALL) USING (codigo)
QUALIFY hasta > desde + INTERVAL 15 MINUTE
