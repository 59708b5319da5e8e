-- Official opened-cases indicator per court as a dated monthly series.
SELECT row_id, trim(dependencia) AS dependencia, make_timestamp(anio, mes, 1, 0, 0, 0) AS fecha_mes,
       CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
FROM indicator_rows
WHERE anio IS NOT NULL AND mes IS NOT NULL
  AND nullif(trim(regexp_replace(regexp_replace(lower(strip_accents(indicador)), '\([^)]*\)', '', 'g'),
                                 '[^a-z0-9]+', '_', 'g'), '_'), '') = 'causas_ingresadas'
ORDER BY dependencia, fecha_mes, row_id
