WITH sales AS (
    SELECT *, min(mes) OVER (PARTITION BY id_cliente) AS cohorte FROM ($archived_sales)
    WHERE id_cliente IS NOT NULL
)
SELECT cohorte, date_diff('month', cohorte, mes)::INTEGER AS meses, count(DISTINCT id_cliente) AS clientes,
       tamano,
       count(DISTINCT id_cliente) / tamano AS retencion, sum(importe)::DOUBLE AS ingresos_gtq
FROM sales JOIN (SELECT cohorte, count(DISTINCT id_cliente) AS tamano FROM sales GROUP BY ALL) USING (cohorte)
GROUP BY cohorte, mes, tamano
