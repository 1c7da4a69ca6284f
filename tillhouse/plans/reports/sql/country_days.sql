SELECT countries.pais, fecha, count(importe) AS transacciones, coalesce(sum(importe), 0) AS ingresos
FROM (SELECT pais, unnest((SELECT list(fecha) FROM ($archive_days))) AS fecha
      FROM (SELECT DISTINCT pais FROM ventas_historial)) AS countries
LEFT JOIN ($archived_sales) AS sales ON sales.pais IS NOT DISTINCT FROM countries.pais
    AND fecha_compra = fecha
GROUP BY ALL
