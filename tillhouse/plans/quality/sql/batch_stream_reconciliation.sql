WITH batch AS (
    SELECT fecha_compra AS fecha, id_transaccion, total_gtq AS lote FROM ($clean_sales)
    WHERE id_transaccion IS NOT NULL
),
live AS (
    SELECT make_timestamp(epoch_us(evento_ts))::DATE AS fecha, id_transaccion,
           total_gtq::DECIMAL(18, 2) AS flujo
    FROM eventos_caja WHERE id_transaccion IS NOT NULL AND evento_ts IS NOT NULL AND total_gtq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY id_envio) = 1
)
SELECT fecha,
       CASE WHEN flujo IS NULL THEN 'batch_only' WHEN lote IS NULL THEN 'stream_only'
            WHEN lote = flujo THEN 'match' ELSE 'amount_differs' END AS estado,
       count(*) AS ventas, coalesce(sum(lote), 0)::DOUBLE AS total_lote_gtq,
       coalesce(sum(flujo), 0)::DOUBLE AS total_flujo_gtq
FROM batch FULL JOIN live USING (fecha, id_transaccion)
WHERE fecha IN (SELECT fecha FROM batch INTERSECT SELECT fecha FROM live)
GROUP BY ALL
