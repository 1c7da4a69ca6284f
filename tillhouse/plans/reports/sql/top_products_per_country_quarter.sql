WITH chart AS (
    SELECT pais, anio, trimestre,
           row_number() OVER (PARTITION BY pais, anio, trimestre
                              ORDER BY sum(importe) DESC, producto)::INTEGER AS puesto,
           producto, sum(importe)::DOUBLE AS ingresos_gtq, sum(unidades)::BIGINT AS unidades_vendidas
    FROM ($archived_sales) WHERE producto IS NOT NULL GROUP BY pais, anio, trimestre, producto
)
SELECT now.*, past.puesto AS puesto_anterior
FROM chart AS now
LEFT JOIN chart AS past ON past.pais IS NOT DISTINCT FROM now.pais AND past.producto = now.producto
                       AND past.anio * 4 + past.trimestre + 1 = now.anio * 4 + now.trimestre
WHERE now.puesto <= 10
