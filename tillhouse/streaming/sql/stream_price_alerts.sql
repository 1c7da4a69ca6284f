SELECT id_envio, trim(sent.producto, ' ') AS producto, precio_unitario_gtq, precio_base_gtq,
       CASE WHEN precio_base_gtq IS NULL THEN 'unknown_product'
            WHEN precio_unitario_gtq IS NULL THEN 'no_price'
            WHEN precio_unitario_gtq::DECIMAL(18, 2) < round(precio_base_gtq::DECIMAL(18, 2) * 0.88, 2)
                THEN 'too_low'
            WHEN precio_unitario_gtq::DECIMAL(18, 2) > round(precio_base_gtq::DECIMAL(18, 2) * 1.12, 2)
                THEN 'too_high'
       END AS alerta
FROM eventos_caja AS sent LEFT JOIN catalogo_productos AS listed ON listed.producto = trim(sent.producto, ' ')
WHERE sent.producto IS NOT NULL AND alerta IS NOT NULL
