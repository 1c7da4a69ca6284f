SELECT pais, fecha, transacciones, ingresos::DOUBLE AS ingresos_gtq,
       avg(ingresos) OVER (PARTITION BY pais ORDER BY fecha ROWS 6 PRECEDING)::DOUBLE AS media_7d_gtq,
       sum(ingresos) OVER (PARTITION BY pais, year(fecha) ORDER BY fecha)::DOUBLE AS acumulado_anio_gtq
FROM ($country_days)
