WITH kept AS (SELECT pais, count(*) AS filas FROM ($clean_sales) GROUP BY ALL)
SELECT raw.pais, count(*) AS leidas,
       count(*) FILTER (motivo = 'bad_date') AS fecha_mala,
       count(*) FILTER (motivo = 'bad_units') AS unidades_malas,
       count(*) FILTER (motivo = 'bad_price') AS precio_malo,
       count(*) FILTER (motivo IS NULL) - coalesce(max(kept.filas), 0) AS duplicadas,
       coalesce(max(kept.filas), 0) AS conservadas
FROM ($normalised_sales) AS raw LEFT JOIN kept ON raw.pais IS NOT DISTINCT FROM kept.pais
GROUP BY ALL
