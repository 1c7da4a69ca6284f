SELECT columna, valor,
       first_value(valor) OVER (
           PARTITION BY columna, strip_accents(lower(regexp_replace(valor, '[\s\p{Z}]', '', 'g')))
           ORDER BY count(*) DESC, valor
       ) AS habitual,
       count(*) AS ventas, sum(total_gtq)::DOUBLE AS ingresos_gtq
FROM ($clean_sales) UNPIVOT (valor FOR columna IN (pais, categoria, canal_venta, metodo_pago))
GROUP BY columna, valor
QUALIFY valor <> habitual
