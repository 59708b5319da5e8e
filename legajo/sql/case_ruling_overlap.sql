-- Overlap of case ids (kept intake lines) and ruling ids (ruling parts).
WITH i AS (
    SELECT regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s, regexp_replace(fecha_ingreso, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d
    FROM case_intake
    WHERE fecha_ingreso IS NOT NULL OR ipp IS NOT NULL OR tipo_tramite IS NOT NULL
       OR caratula_anonimizada IS NOT NULL OR delito IS NOT NULL
), cases AS (
    SELECT CASE
               WHEN s IS NULL OR s = '' OR lower(s) = 'nan' THEN NULL
               WHEN regexp_matches(s, '^PP[-\s\x{00A0}]+') AND NOT (substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) IN ('OE', 'AM', 'QU', 'HC', 'FC', 'AC', 'HD', 'DC'))
                    AND regexp_full_match(regexp_replace(s, '^PP[-\s\x{00A0}]+', ''), '\d{2}-\d{2}-\d{6}-\d{2}/\d{2}')
                   THEN regexp_replace(s, '^PP[-\s\x{00A0}]+', '')
               ELSE s
           END AS id
    FROM i
    WHERE year(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                    THEN coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%dT%H:%M:%S'),
                                  try_strptime(d, '%Y-%m-%d')) END) >= 2020
), r AS (
    SELECT regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s,
           nullif(regexp_replace(ipp_normalizada, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS pre,
           greatest(len(list_filter(list_transform(regexp_split_to_array(coalesce(resolucion, ''), '(?i)[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*,[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+/[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+-[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+y[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+'),
                                                   lambda x: regexp_replace(x, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                                    lambda x: x <> '')), 1) AS n_parts
    FROM ruling_rows
), rulings AS (
    SELECT coalesce(pre, CASE
               WHEN s IS NULL OR s = '' OR lower(s) = 'nan' THEN NULL
               WHEN regexp_matches(s, '^PP[-\s\x{00A0}]+') AND NOT (substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) IN ('OE', 'AM', 'QU', 'HC', 'FC', 'AC', 'HD', 'DC'))
                    AND regexp_full_match(regexp_replace(s, '^PP[-\s\x{00A0}]+', ''), '\d{2}-\d{2}-\d{6}-\d{2}/\d{2}')
                   THEN regexp_replace(s, '^PP[-\s\x{00A0}]+', '')
               ELSE s
           END) AS id, n_parts FROM r
), cid AS (SELECT DISTINCT id FROM cases WHERE id IS NOT NULL),
   rid AS (SELECT id, sum(n_parts) AS n FROM rulings WHERE id IS NOT NULL GROUP BY id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cases) AS n_causas,
       (SELECT CAST(count(*) AS BIGINT) FROM cid) AS n_ipp_causas,
       (SELECT CAST(count(*) AS BIGINT) FROM rid) AS n_ipp_resoluciones,
       (SELECT CAST(count(*) AS BIGINT) FROM cid JOIN rid USING (id)) AS n_ipp_comunes,
       (SELECT CAST(count(*) AS BIGINT) FROM cid ANTI JOIN rid USING (id)) AS n_solo_causas,
       (SELECT CAST(count(*) AS BIGINT) FROM rid ANTI JOIN cid USING (id)) AS n_solo_resoluciones,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM rid ANTI JOIN cid USING (id)) AS n_filas_huerfanas
