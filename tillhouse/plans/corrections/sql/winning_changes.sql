SELECT * FROM ($usable_changes)
QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY cambio_ts DESC, id_cambio DESC) = 1
