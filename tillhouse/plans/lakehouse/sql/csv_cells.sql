-- Every line of every file as a list of unquoted cells, beside the cells of the file's header.
SELECT archivo, linea, texto, celdas,
       first_value(celdas) OVER file AS nombres,
       row_number() OVER file = 1 AS es_cabecera
FROM (
    SELECT *, [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS celdas
    FROM ventas_csv
)
WINDOW file AS (PARTITION BY archivo ORDER BY linea)
