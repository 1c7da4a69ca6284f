WITH months AS (SELECT mes, categoria, sum(importe)::DOUBLE AS ingresos FROM ($archived_sales) GROUP BY ALL)
SELECT now.mes, now.categoria, now.ingresos AS ingresos_gtq,
       last_month.ingresos AS mes_anterior_gtq, last_year.ingresos AS anio_anterior_gtq,
       now.ingresos / last_month.ingresos - 1 AS cambio_mensual,
       now.ingresos / last_year.ingresos - 1 AS cambio_anual
FROM months AS now
LEFT JOIN months AS last_month
       ON last_month.categoria IS NOT DISTINCT FROM now.categoria
           AND last_month.mes = now.mes - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
       ON last_year.categoria IS NOT DISTINCT FROM now.categoria AND last_year.mes = now.mes - INTERVAL 1 YEAR
