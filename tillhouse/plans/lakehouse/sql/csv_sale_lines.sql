-- The sale columns of every non-empty line after a header, and its file.
SELECT archivo,
       nullif(celdas[list_position(nombres, 'id_transaccion')], '') AS id_transaccion,
       nullif(celdas[list_position(nombres, 'fecha_compra')], '') AS fecha_compra,
       nullif(celdas[list_position(nombres, 'id_cliente')], '') AS id_cliente,
       nullif(celdas[list_position(nombres, 'pais')], '') AS pais,
       nullif(celdas[list_position(nombres, 'sucursal')], '') AS sucursal,
       nullif(celdas[list_position(nombres, 'producto')], '') AS producto,
       nullif(celdas[list_position(nombres, 'categoria')], '') AS categoria,
       nullif(celdas[list_position(nombres, 'unidades')], '') AS unidades,
       nullif(celdas[list_position(nombres, 'precio_unitario_gtq')], '') AS precio_unitario_gtq,
       nullif(celdas[list_position(nombres, 'canal_venta')], '') AS canal_venta,
       nullif(celdas[list_position(nombres, 'metodo_pago')], '') AS metodo_pago
FROM ($csv_cells)
WHERE NOT es_cabecera AND texto <> ''
