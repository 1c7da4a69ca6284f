SELECT DISTINCT *, unidades * precio_unitario_gtq::DECIMAL(18, 2) AS importe
FROM ventas_cambios
WHERE id_transaccion IS NOT NULL
  AND (anulada OR (fecha_compra IS NOT NULL AND unidades > 0 AND precio_unitario_gtq > 0))
