SELECT pais, sucursal, producto, ingresos::DOUBLE AS ingresos_gtq,
       acumulado::DOUBLE / total AS cuota_acumulada,
       CASE WHEN acumulado - ingresos < total * 0.80 THEN 'A'
            WHEN acumulado - ingresos < total * 0.95 THEN 'B' ELSE 'C' END AS clase
FROM (
    SELECT pais, sucursal, producto, sum(importe) AS ingresos,
           sum(sum(importe)) OVER (PARTITION BY pais, sucursal ORDER BY sum(importe) DESC, producto)
               AS acumulado,
           sum(sum(importe)) OVER (PARTITION BY pais, sucursal) AS total
    FROM ($archived_sales) WHERE pais IS NOT NULL AND sucursal IS NOT NULL AND producto IS NOT NULL
    GROUP BY pais, sucursal, producto
)
