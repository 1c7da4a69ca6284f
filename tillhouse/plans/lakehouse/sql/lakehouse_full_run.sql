WITH bronze AS MATERIALIZED ($bronze_ingest),
ventas_crudas AS (
    SELECT * REPLACE (
        if(id_transaccion SIMILAR TO ' *[+-]?\d+ *', try_cast(id_transaccion AS BIGINT), NULL)
            AS id_transaccion,
        if(id_cliente SIMILAR TO ' *[+-]?\d+ *', try_cast(id_cliente AS BIGINT), NULL) AS id_cliente
    ) FROM bronze
)
SELECT 'ventas_raw' AS tabla, count(*) AS filas, NULL::DOUBLE AS ingresos_gtq FROM bronze
UNION ALL SELECT 'ventas_limpias', count(*), sum(total_gtq)::DOUBLE FROM ($clean_sales)
UNION ALL SELECT tabla, filas, ingresos_gtq FROM ($gold_publish_all)
