SELECT pais, canal_venta, metodo_pago, transacciones, ingresos::DOUBLE AS ingresos_gtq,
       ((ingresos * 200)::HUGEINT + transacciones) // (2 * transacciones) / 100 AS ticket_promedio_gtq,
       ingresos::DOUBLE / sum(ingresos) OVER channel AS cuota_pago,
       sum(ingresos) OVER channel::DOUBLE / sum(ingresos) OVER (PARTITION BY pais) AS cuota_canal
FROM (SELECT pais, canal_venta, metodo_pago, count(*) AS transacciones, sum(importe) AS ingresos
      FROM ($archived_sales) GROUP BY ALL)
WINDOW channel AS (PARTITION BY pais, canal_venta)
