SELECT particion, count(*) AS mensajes, min(posicion) AS primera_posicion, max(posicion) AS ultima_posicion,
       count(*) FILTER (paso > 1) AS huecos, coalesce(sum(paso - 1), 0)::BIGINT AS faltantes,
       count(*) FILTER (retrocede) AS retrocesos, coalesce(sum(octet_length(valor)), 0)::BIGINT AS bytes
FROM (SELECT *, posicion - lag(posicion) OVER log AS paso, kafka_ts < lag(kafka_ts) OVER log AS retrocede
      FROM mensajes_topico WINDOW log AS (PARTITION BY particion ORDER BY posicion))
GROUP BY ALL
