WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ventas_crudas)
    UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(*)))
),
commonest AS (
    SELECT columna, valor AS mas_frecuente, count(*) AS veces FROM cells WHERE valor IS NOT NULL
    GROUP BY columna, valor
    QUALIFY row_number() OVER (PARTITION BY columna ORDER BY veces DESC, valor) = 1
)
SELECT column_name AS columna, count(cells.columna) AS filas, count(cells.columna) - count(valor) AS nulos,
       count(*) FILTER (trim(valor, ' ') = '') AS vacios,
       count(*) FILTER (trim(valor, ' ') <> '' AND (valor LIKE ' %' OR valor LIKE '% ')) AS con_espacios,
       count(DISTINCT valor) AS distintos, max(length(valor))::INTEGER AS longitud_max, mas_frecuente, veces
FROM (DESCRIBE ventas_crudas)
LEFT JOIN cells ON cells.columna = column_name
LEFT JOIN commonest ON commonest.columna = column_name
GROUP BY column_name, mas_frecuente, veces
