SELECT pais, sucursal, sum(importe)::DOUBLE AS ingresos_gtq,
       count(DISTINCT id_cliente) AS clientes_unicos, count(DISTINCT fecha_compra) AS dias_activos,
       rank() OVER (PARTITION BY pais ORDER BY sum(importe) DESC) AS puesto,
       count(*) OVER (PARTITION BY pais) AS sucursales_activas,
       sum(importe)::DOUBLE / sum(sum(importe)) OVER (PARTITION BY pais) AS cuota
FROM ($archived_sales) WHERE pais IS NOT NULL AND sucursal IS NOT NULL
GROUP BY pais, sucursal
