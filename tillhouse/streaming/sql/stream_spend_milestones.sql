WITH running AS (
    SELECT *, sum((total_gtq * 100)::BIGINT) OVER (PARTITION BY id_cliente ORDER BY recibido_ts, id_envio)
               AS centavos
    FROM eventos_caja WHERE id_cliente IS NOT NULL AND total_gtq IS NOT NULL
)
SELECT id_envio, id_cliente, recibido_ts, floor(centavos / 50000)::BIGINT AS nivel,
       centavos / 100 AS acumulado_gtq
FROM running
QUALIFY nivel > greatest(0, max(nivel) OVER (PARTITION BY id_cliente ORDER BY recibido_ts, id_envio
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
