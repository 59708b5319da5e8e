-- Official indicator rows with a year and month, labels trimmed, dimension
-- folded, slug added and NaN values turned into null.
SELECT row_id,
       regexp_replace(departamento, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS departamento,
       regexp_replace(dependencia, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dependencia,
       anio, mes,
       lower(strip_accents(regexp_replace(dimension, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS dimension,
       regexp_replace(indicador, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS indicador,
       nullif(trim(regexp_replace(regexp_replace(lower(strip_accents(indicador)), '\([^)]*\)', '', 'g'),
                                  '[^a-z0-9]+', '_', 'g'), '_'), '') AS indicador_slug,
       CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
FROM indicator_rows
WHERE anio IS NOT NULL AND mes IS NOT NULL
