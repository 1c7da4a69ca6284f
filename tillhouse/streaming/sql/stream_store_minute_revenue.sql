SELECT time_bucket(INTERVAL 1 MINUTE, evento_ts) AS minuto, trim(sucursal, ' ') AS sucursal, listed.pais,
       nombre,
       count(id_transaccion) AS transacciones, $reported_revenue AS ingresos_gtq,
       sum(unidades)::BIGINT AS unidades_vendidas
FROM eventos_caja LEFT JOIN sucursales AS listed ON codigo = trim(sucursal, ' ')
WHERE evento_ts IS NOT NULL GROUP BY ALL
