round(unidades::DECIMAL(10, 0) * precio_unitario_gtq::VARCHAR::DECIMAL(28, 14), 2)::DECIMAL(38, 2)
