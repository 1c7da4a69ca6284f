SELECT * EXCLUDE (mensaje, es_objeto) FROM ($decoded_messages)
