-- Monthly official figures per court for the four reconciled indicators,
-- taking the value of the row with the smallest row_id.
WITH n AS (
    SELECT row_id, trim(dependencia) AS dependencia, anio, mes,
           nullif(trim(regexp_replace(regexp_replace(lower(strip_accents(indicador)), '\([^)]*\)', '', 'g'),
                                      '[^a-z0-9]+', '_', 'g'), '_'), '') AS slug,
           CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
    FROM indicator_rows
    WHERE anio IS NOT NULL AND mes IS NOT NULL
)
SELECT dependencia, anio, mes, make_timestamp(anio, mes, 1, 0, 0, 0) AS fecha_mes,
       arg_min(valor, row_id) FILTER (WHERE slug = 'causas_ingresadas') AS causas_ingresadas,
       arg_min(valor, row_id) FILTER (WHERE slug = 'causas_finalizadas') AS causas_finalizadas,
       arg_min(valor, row_id) FILTER (WHERE slug = 'tasa_de_resolucion') AS tasa_de_resolucion,
       arg_min(valor, row_id) FILTER (WHERE slug = 'tramites_de_resoluciones') AS tramites_de_resoluciones
FROM n
WHERE valor IS NOT NULL
GROUP BY dependencia, anio, mes
