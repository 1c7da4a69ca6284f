SELECT particion, posicion, kafka_ts,
       CASE WHEN coalesce(mensaje, '') = '' THEN 'empty' WHEN NOT es_objeto THEN 'malformed'
            WHEN "timestamp" IS NULL THEN 'no_timestamp' ELSE 'bad_timestamp' END AS motivo,
       mensaje
FROM ($decoded_messages) WHERE evento_ts IS NULL
