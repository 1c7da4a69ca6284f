SELECT anio, trimestre,
       if(reprocesado, coalesce(listed.categoria, sales.categoria), sales.categoria) AS categoria,
       count(*) AS transacciones, sum(importe)::DOUBLE AS ingresos_gtq, reprocesado
FROM (SELECT *, fecha_compra >= date_trunc('quarter', max(fecha_compra) OVER ()) AS reprocesado
      FROM ($archived_sales)) AS sales
LEFT JOIN catalogo_productos AS listed USING (producto)
GROUP BY ALL
