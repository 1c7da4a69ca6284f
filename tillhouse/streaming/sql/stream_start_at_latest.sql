SELECT particion, min(posicion) AS primera_posicion, max(posicion) AS ultima_posicion, count(*) AS mensajes,
       $reported_revenue AS ingresos_gtq
FROM ($decoded_messages)
LEFT JOIN (SELECT particion, max(posicion) AS omitida FROM mensajes_topico WHERE $before_half_time
    GROUP BY ALL)
    USING (particion)
WHERE omitida IS NULL OR posicion > omitida
GROUP BY particion
