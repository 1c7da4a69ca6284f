SELECT categoria, count(*) AS ventas,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticidad,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercepto,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r2
FROM (SELECT categoria, ln((precio * 100)::BIGINT / (base * 100)::BIGINT) AS x, ln(unidades) AS y
      FROM ($listed_sales) WHERE precio BETWEEN base * 0.85 AND base * 1.15)
GROUP BY categoria
