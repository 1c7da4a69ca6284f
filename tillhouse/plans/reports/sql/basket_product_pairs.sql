SELECT producto_a, producto_b, cestas, cestas / total AS soporte,
       cestas / con_a AS confianza_ab, cestas / con_b AS confianza_ba,
       cestas * total / (con_a * con_b) AS lift
FROM (SELECT *, (SELECT count(DISTINCT cesta) FROM ($basket_items)) AS total FROM ($recurring_pairs))
