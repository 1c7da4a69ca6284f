SELECT DISTINCT * EXCLUDE (id_envio, recibido_ts) FROM eventos_caja WHERE evento_ts IS NOT NULL
