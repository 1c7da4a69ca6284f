2 * epoch_us(kafka_ts) < (SELECT epoch_us(min(kafka_ts)) + epoch_us(max(kafka_ts)) FROM mensajes_topico)
