WITH lines AS ($csv_cells),
stored AS (SELECT * FROM lines WHERE NOT es_cabecera AND texto <> ''),
headers AS (
    SELECT columna, min(archivo) AS primer_archivo, count(*) AS archivos
    FROM (SELECT archivo, unnest(nombres) AS columna FROM lines WHERE es_cabecera) GROUP BY ALL
),
filled AS (
    SELECT columna, count(nullif(celda, '')) AS filled
    FROM (SELECT unnest(nombres) AS columna, unnest(celdas) AS celda FROM stored) GROUP BY ALL
)
SELECT headers.*, coalesce(filled, 0) AS con_valor, (SELECT count(*) FROM stored) - con_valor AS nulos
FROM headers LEFT JOIN filled USING (columna)
