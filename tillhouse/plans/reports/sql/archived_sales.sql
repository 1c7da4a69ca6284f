-- The archive with exact amounts and calendar columns.
SELECT *, unidades * precio_unitario_gtq::DECIMAL(18, 2) AS importe,
       year(fecha_compra)::INTEGER AS anio, quarter(fecha_compra)::INTEGER AS trimestre,
       date_trunc('month', fecha_compra)::DATE AS mes
FROM ventas_historial
