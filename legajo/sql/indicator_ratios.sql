-- Closing ratio, recomputed resolution rate and opened minus closed per court month.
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
           arg_min(valor, row_id) FILTER (WHERE slug = 'causas_finalizadas') AS c
    FROM n
    WHERE valor IS NOT NULL
    GROUP BY dependencia, anio, mes
)
SELECT dependencia, anio, mes,
       CASE WHEN o <> 0 THEN c / o END AS ratio_finalizacion,
       CASE WHEN o <> 0 THEN c / o * 100 END AS tasa_resolucion_calculada,
       o - c AS delta_ingreso_finalizacion
FROM w
