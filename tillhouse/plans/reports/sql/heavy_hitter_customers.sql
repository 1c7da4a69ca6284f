SELECT pais, sucursal, row_number() OVER (store ORDER BY count(*) DESC, id_cliente)::INTEGER AS puesto,
       id_cliente,
       count(*) AS lineas_aprox, sum(count(*)) OVER store::BIGINT AS lineas_tienda
FROM ventas_historial WHERE pais IS NOT NULL AND sucursal IS NOT NULL AND id_cliente IS NOT NULL
GROUP BY pais, sucursal, id_cliente
WINDOW store AS (PARTITION BY pais, sucursal)
QUALIFY puesto <= 5
