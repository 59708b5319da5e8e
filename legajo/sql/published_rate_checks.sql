-- Published resolution rate against closed over opened times 100, per court month.
WITH n AS (
    SELECT row_id, trim(dependencia) AS dependencia, anio, mes,
           nullif(trim(regexp_replace(regexp_replace(lower(strip_accents(indicador)), '\([^)]*\)', '', 'g'),
                                      '[^a-z0-9]+', '_', 'g'), '_'), '') AS slug,
           CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
    FROM indicator_rows
    WHERE anio IS NOT NULL AND mes IS NOT NULL
), w AS (
    SELECT dependencia, anio, mes,
           arg_min(valor, row_id) FILTER (WHERE slug = 'causas_ingresadas') AS o,
           arg_min(valor, row_id) FILTER (WHERE slug = 'causas_finalizadas') AS c,
           arg_min(valor, row_id) FILTER (WHERE slug = 'tasa_de_resolucion') AS t
    FROM n
    WHERE valor IS NOT NULL
    GROUP BY dependencia, anio, mes
)
SELECT dependencia, 'consistencia_interna' AS nivel, 'mensual' AS granularidad,
       'tasa_de_resolucion' AS indicador_slug, printf('%04d-%02d', anio, mes) AS periodo,
       t AS valor_oficial, c / o * 100 AS valor_pipeline, c / o * 100 - t AS diff,
       CASE WHEN t <> 0 THEN (c / o * 100) / t END AS ratio,
       CAST(NULL AS BOOLEAN) AS dentro_banda, CAST(NULL AS DOUBLE) AS correlacion,
       CASE WHEN abs(c / o * 100 - t) <= 0.5 THEN 'consistencia_interna_ok'
            ELSE 'consistencia_interna_revisar' END AS clasificacion
FROM w
WHERE o IS NOT NULL AND c IS NOT NULL AND t IS NOT NULL AND o <> 0
