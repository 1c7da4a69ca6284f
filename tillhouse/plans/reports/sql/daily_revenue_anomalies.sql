WITH days AS ($country_days),
judged AS (
    SELECT today.pais, today.fecha, today.ingresos, list(past.ingresos ORDER BY past.ingresos) AS semanas
    FROM days AS today
    JOIN days AS past ON past.pais = today.pais
        AND today.fecha - past.fecha IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) = 8
)
SELECT pais, fecha, ingresos::DOUBLE AS ingresos_gtq, habitual::DOUBLE AS habitual_gtq,
       if(ingresos > habitual, 'high', 'low') AS tipo
FROM (SELECT *, (semanas[4] + semanas[5]) * 0.5 AS habitual FROM judged)
WHERE habitual > 0 AND (ingresos > 2 * habitual OR 2 * ingresos < habitual)
