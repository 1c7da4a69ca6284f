WITH idle AS (
    SELECT codigo, fecha, fecha - row_number() OVER (PARTITION BY codigo ORDER BY fecha)::INTEGER AS racha
    FROM (SELECT *, unnest((SELECT list(fecha) FROM ($archive_days))) AS fecha FROM sucursales) AS listed
    ANTI JOIN ventas_historial AS sales ON sales.pais = listed.pais AND sucursal = nombre
        AND fecha_compra = fecha
)
SELECT codigo, min(fecha) AS desde, max(fecha) AS hasta, count(*)::INTEGER AS dias
FROM idle GROUP BY codigo, racha HAVING count(*) >= 3
