SELECT id + 1 AS desde, following - 1 AS hasta, following - id - 1 AS faltantes
FROM (SELECT id_transaccion AS id, lead(id_transaccion) OVER (ORDER BY id_transaccion) AS following
      FROM ventas_crudas WHERE id_transaccion IS NOT NULL)
WHERE following::HUGEINT - id > 1
