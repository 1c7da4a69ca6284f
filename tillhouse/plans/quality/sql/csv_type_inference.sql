WITH cells AS (
    SELECT archivo, columna, nullif(if(es_cabecera, '', celda), '') AS celda
    FROM (SELECT archivo, es_cabecera, unnest(nombres) AS columna, unnest(celdas) AS celda FROM ($csv_cells))
    WHERE columna IS NOT NULL
),
counts AS (
    SELECT archivo, columna, count(celda) AS todas,
           count(*) FILTER (celda SIMILAR TO '[+-]?\d+') AS enteros,
           count(*) FILTER (celda SIMILAR TO '[+-]?\d+\.\d+') AS decimales,
           count(try_cast(celda AS DATE)) FILTER (celda SIMILAR TO '\d{4}-\d\d-\d\d' AND celda >= '0001')
               AS fechas,
           count(try_cast(celda AS INTEGER)) AS de_32, count(try_cast(celda AS BIGINT)) AS de_64
    FROM cells GROUP BY ALL
)
SELECT archivo, columna,
       CASE WHEN todas = 0 THEN 'string'
            WHEN enteros = todas AND de_32 = todas THEN 'int'
            WHEN enteros = todas AND de_64 = todas THEN 'bigint'
            WHEN enteros + decimales = todas THEN 'double'
            WHEN fechas = todas THEN 'date'
            ELSE 'string' END AS tipo,
       enteros, decimales, fechas, todas - enteros - decimales - fechas AS otros
FROM counts
