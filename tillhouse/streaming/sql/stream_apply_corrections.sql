SELECT id_transaccion, id_cambio, cambio_ts, anulada, if(anulada, NULL, fecha_compra) AS fecha_compra,
       if(anulada, NULL, importe)::DOUBLE AS total_gtq
FROM ($winning_changes)
