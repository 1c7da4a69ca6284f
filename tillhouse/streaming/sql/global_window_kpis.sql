SELECT ventana_inicio, ventana_fin, count(id_transaccion) AS transacciones, $reported_revenue AS ingresos_gtq,
       sign(sum(millonesimas)) * ((abs(sum(millonesimas)) + 5000 * count(total_gtq)) // (10000 * count(total_gtq))) / 100
           AS ticket_promedio_gtq,
       sum(unidades)::BIGINT AS unidades_vendidas
FROM (SELECT *, (total_gtq::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS millonesimas
    FROM ($sliding_windows))
GROUP BY ventana_inicio, ventana_fin
