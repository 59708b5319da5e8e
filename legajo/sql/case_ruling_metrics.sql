-- Per canonical case id: ruling parts, first and last ruling date, the
-- categories seen (sorted, ' | ') and the seven outcome flags.
WITH r AS (
    SELECT row_id,
           regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s,
           nullif(regexp_replace(ipp_normalizada, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS pre,
           regexp_replace(anio_celda, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cell,
           list_filter(list_transform(regexp_split_to_array(coalesce(resolucion, ''), '(?i)[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*,[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+/[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+-[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+y[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+'),
                                      lambda x: regexp_replace(x, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                       lambda x: x <> '') AS parts
    FROM ruling_rows
), k AS (
    SELECT *,
           CASE
               WHEN s IS NULL OR s = '' OR lower(s) = 'nan' THEN NULL
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) IN ('OE', 'AM', 'QU', 'HC', 'FC', 'AC', 'HD', 'DC') THEN s
               WHEN regexp_matches(s, '^PP[-\s\x{00A0}]+') THEN
                   CASE WHEN regexp_full_match(regexp_replace(s, '^PP[-\s\x{00A0}]+', ''), '\d{2}-\d{2}-\d{6}-\d{2}/\d{2}')
                        THEN regexp_replace(s, '^PP[-\s\x{00A0}]+', '') ELSE s END
               ELSE s
           END AS own_key,
           CASE WHEN NOT (regexp_full_match(cell, '\d+(\.0)?')
                          AND TRY_CAST(regexp_extract(cell, '^(\d+)', 1) AS BIGINT) BETWEEN 2000 AND 2100)
                     AND regexp_full_match(cell, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), try_strptime(cell, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(cell, '%Y-%m-%d')) END AS fecha
    FROM r
), parts AS (
    SELECT coalesce(pre, own_key) AS ipp_canonico, fecha,
           unnest(CASE WHEN len(parts) = 0 THEN [NULL::VARCHAR] ELSE parts END) AS parte
    FROM k
), d AS (
    SELECT nullif(regexp_replace(lower(strip_accents(regexp_replace(token_normalizado, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                 '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '') AS clave,
           arg_min(categoria, entry_no) AS categoria
    FROM ruling_dictionary
    GROUP BY 1
), c AS (
    SELECT p.ipp_canonico, p.fecha, coalesce(d.categoria, 'sin_match') AS cat
    FROM parts p
    LEFT JOIN d ON d.clave IS NOT NULL
               AND d.clave = nullif(regexp_replace(lower(strip_accents(regexp_replace(p.parte, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                                   '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '')
)
SELECT ipp_canonico, CAST(count(*) AS BIGINT) AS n_resoluciones,
       min(fecha) AS fecha_primera_resolucion, max(fecha) AS fecha_ultima_resolucion,
       array_to_string(list_sort(list_distinct(list(cat))), ' | ') AS categorias_resolucion,
       bool_or(cat = 'cierre de proceso') AS tiene_cierre_proceso,
       bool_or(cat = 'elevacion a juicio') AS tiene_elevacion_juicio,
       bool_or(cat = 'salida alternativa') AS tiene_salida_alternativa,
       bool_or(cat = 'competencia') AS tiene_competencia,
       bool_or(cat = 'medida de coercion') AS tiene_medida_coercion,
       bool_or(cat = 'derivacion a servicio local') AS tiene_derivacion_servicio_local,
       bool_or(cat = 'rebeldia') AS tiene_rebeldia
FROM c
WHERE ipp_canonico IS NOT NULL
GROUP BY ipp_canonico
