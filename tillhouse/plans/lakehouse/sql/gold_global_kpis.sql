SELECT count(id_transaccion) AS total_transacciones,
       sum(total_gtq)::DOUBLE AS ingresos_totales_gtq,
       ((sum(total_gtq) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS ticket_promedio_gtq,
       (sum(unidades) * 200 + count(*)) // (2 * count(*)) / 100 AS unidades_promedio_por_compra,
       count(DISTINCT id_cliente) AS clientes_unicos,
       count(DISTINCT producto) AS productos_en_catalogo,
       count(DISTINCT sucursal) AS sucursales_activas
FROM ($clean_sales)
