WITH candidates AS (
    SELECT *, 1 AS fuente FROM ventas_historial
    UNION ALL BY NAME SELECT * EXCLUDE (total_gtq, mes), 2 AS fuente FROM ($clean_sales)
    UNION ALL BY NAME SELECT *, make_timestamp(epoch_us(evento_ts))::DATE AS fecha_compra, 3 AS fuente
    FROM eventos_caja WHERE evento_ts IS NOT NULL AND unidades > 0 AND precio_unitario_gtq > 0
)
SELECT date_trunc('month', fecha_compra)::DATE AS mes,
       array_to_string(trim(categoria, ' ').split(' ').apply($title_case), ' ') AS categoria,
       count(*) AS transacciones, count(*) FILTER (fuente = 3) AS en_vivo,
       sum($line_total)::DOUBLE AS ingresos_gtq
FROM (FROM candidates WHERE id_transaccion IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY fuente, id_envio) = 1)
GROUP BY ALL
