SELECT archivo, len(nombres)::INTEGER AS columnas, count(*) - 1 AS lineas,
       count(*) FILTER (NOT es_cabecera AND texto = '') AS vacias,
       count(*) FILTER (texto <> '' AND len(celdas) < len(nombres)) AS cortas,
       count(*) FILTER (texto <> '' AND len(celdas) > len(nombres)) AS largas,
       count(*) FILTER (NOT es_cabecera AND texto <> '' AND len(celdas) = len(nombres)) AS correctas
FROM ($csv_cells) GROUP BY archivo, nombres
