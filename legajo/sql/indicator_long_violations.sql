-- Violations of the long indicator contract per column and check.
WITH n AS (
    SELECT anio, mes, trim(dependencia) AS dependencia,
           nullif(trim(regexp_replace(regexp_replace(lower(strip_accents(indicador)), '\([^)]*\)', '', 'g'),
                                      '[^a-z0-9]+', '_', 'g'), '_'), '') AS slug,
           CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
    FROM indicator_rows
    WHERE anio IS NOT NULL AND mes IS NOT NULL
), c AS (
    SELECT CAST(count(*) FILTER (WHERE anio < 2020 OR anio > 2030) AS BIGINT) AS a,
           CAST(count(*) FILTER (WHERE mes < 1 OR mes > 12) AS BIGINT) AS m,
           CAST(count(*) FILTER (WHERE slug IS NULL) AS BIGINT) AS s,
           CAST(count(*) FILTER (WHERE valor IS NULL) AS BIGINT) AS v,
           CAST(count(*) FILTER (WHERE dependencia IS NULL) AS BIGINT) AS d
    FROM n
)
SELECT columna, chequeo, violaciones, violaciones = 0 AS ok
FROM (
    SELECT 'anio' AS columna, 'rango' AS chequeo, a AS violaciones FROM c
    UNION ALL SELECT 'mes', 'rango', m FROM c
    UNION ALL SELECT 'indicador_slug', 'nulo', s FROM c
    UNION ALL SELECT 'valor', 'nulo', v FROM c
    UNION ALL SELECT 'dependencia', 'nulo', d FROM c
)
