WITH winners AS ($winning_changes)
SELECT * FROM ventas_historial ANTI JOIN winners USING (id_transaccion)
UNION ALL BY NAME
SELECT * EXCLUDE (id_cambio, cambio_ts, anulada, importe) FROM winners WHERE NOT anulada
