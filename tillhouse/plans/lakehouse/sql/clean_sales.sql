-- Silver rows with an exact total.
SELECT * EXCLUDE (original, motivo),
       $line_total AS total_gtq,
       year(fecha_compra)::INTEGER AS anio,
       quarter(fecha_compra)::INTEGER AS trimestre,
       month(fecha_compra)::INTEGER AS mes
FROM ($normalised_sales)
WHERE motivo IS NULL
QUALIFY row_number() OVER (
    PARTITION BY id_transaccion
    ORDER BY fecha_compra, id_cliente NULLS FIRST, pais NULLS FIRST, sucursal NULLS FIRST,
             producto NULLS FIRST, categoria NULLS FIRST, unidades, precio_unitario_gtq,
             canal_venta NULLS FIRST, metodo_pago NULLS FIRST
) = 1
