SELECT id_envio, id_transaccion, sucursal, total_gtq, esperado::DOUBLE AS total_esperado_gtq,
       (total_gtq::DECIMAL(18, 2) - esperado)::DOUBLE AS diferencia_gtq
FROM (SELECT *, unidades * precio_unitario_gtq::DECIMAL(18, 2) AS esperado FROM eventos_caja)
WHERE esperado IS NOT NULL AND total_gtq::DECIMAL(18, 2) IS DISTINCT FROM esperado
