SELECT tabla,
       row_number() OVER (PARTITION BY tabla
                          ORDER BY periodo, ingresos_gtq DESC, clave NULLS FIRST, subclave NULLS FIRST
       )::INTEGER AS puesto,
       clave, subclave, ingresos_gtq
FROM ($gold_rows)
QUALIFY puesto <= 20
