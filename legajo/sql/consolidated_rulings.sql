-- The consolidated resolutions table: one row per ruling part with source
-- generation, case id type and key, ruling date, canonical ruling, category
-- and review flag.
WITH r AS (
    SELECT row_id, regexp_replace(dependencia, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dependencia,
           regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s,
           nullif(regexp_replace(ipp_normalizada, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS pre,
           regexp_replace(anio_celda, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cell, resolucion,
           CASE regexp_extract(source_file, '([^/]*)$', 1)
               WHEN 'resoluciones_2017_2019.xlsx' THEN 'backfill_2017_2019'
               WHEN 'resoluciones_2020_2023a.xlsx' THEN 'backfill_2020_2023a'
               WHEN 'resoluciones_2023b_2026.xlsx' THEN 'raw_2023b_2026'
           END AS fuente_raw,
           list_filter(list_transform(regexp_split_to_array(coalesce(resolucion, ''), '(?i)[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*,[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+/[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+-[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+y[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+'),
                                      lambda x: regexp_replace(x, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                       lambda x: x <> '') AS parts
    FROM ruling_rows
), t AS (
    SELECT *,
           CASE
               WHEN s IS NULL OR s = '' OR lower(s) = 'nan' THEN 'nulo'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'OE' THEN 'oficio_exhorto'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'AM' THEN 'amparo'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'QU' THEN 'querella'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'HC' THEN 'habeas_corpus'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'FC' THEN 'faltas_contravenciones'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'AC' THEN 'apelacion_contravencional'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'HD' THEN 'habeas_data'
               WHEN substr(s, 3, 1) = '-' AND upper(substr(s, 1, 2)) = 'DC' THEN 'dictamen_civil'
               WHEN regexp_matches(s, '^PP[-\s\x{00A0}]+') THEN
                   CASE WHEN regexp_full_match(regexp_replace(s, '^PP[-\s\x{00A0}]+', ''),
                                               '\d{2}-\d{2}-\d{6}-\d{2}/\d{2}') THEN 'estandar'
                        ELSE 'pp_malformada' END
               WHEN regexp_full_match(s, '\d{2}-\d{2}-\d{6}-\d{2}/\d{2}') THEN 'estandar'
               ELSE 'externa'
           END AS tipo_ipp,
           CASE WHEN regexp_full_match(cell, '\d+(\.0)?')
                     AND TRY_CAST(regexp_extract(cell, '^(\d+)', 1) AS BIGINT) BETWEEN 2000 AND 2100
                THEN TRY_CAST(regexp_extract(cell, '^(\d+)', 1) AS BIGINT) END AS bare_year
    FROM r
), k AS (
    SELECT *,
           coalesce(pre, CASE WHEN tipo_ipp = 'nulo' THEN NULL
                              WHEN tipo_ipp = 'estandar' THEN regexp_replace(s, '^PP[-\s\x{00A0}]+', '')
                              ELSE s END) AS ipp_canonico,
           CASE WHEN bare_year IS NULL AND regexp_full_match(cell, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), try_strptime(cell, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(cell, '%Y-%m-%d')) END AS fecha
    FROM t
), p AS (
    SELECT *, CAST(unnest(range(len(kept))) AS INTEGER) AS parte_idx, unnest(kept) AS parte
    FROM (SELECT *, CASE WHEN len(parts) = 0 THEN [NULL::VARCHAR] ELSE parts END AS kept FROM k)
), d AS (
    SELECT clave, arg_min(resolucion_canonica, entry_no) AS canonica, arg_min(categoria, entry_no) AS categoria,
           arg_min(lower(regexp_replace(validar, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), entry_no) AS validar
    FROM (SELECT *, nullif(regexp_replace(lower(strip_accents(regexp_replace(token_normalizado, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                          '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '') AS clave
          FROM ruling_dictionary)
    WHERE clave IS NOT NULL
    GROUP BY clave
)
SELECT p.row_id, p.parte_idx, p.dependencia, p.s AS ipp_original, p.ipp_canonico, p.tipo_ipp,
       p.fecha AS fecha_resolucion, coalesce(CAST(year(p.fecha) AS BIGINT), p.bare_year) AS anio_resolucion,
       CAST(month(p.fecha) AS BIGINT) AS mes_resolucion, p.resolucion AS resolucion_raw,
       d.canonica AS resolucion_canonica, coalesce(d.categoria, 'sin_match') AS categoria_resolucion,
       len(p.parts) >= 2 AS multi_resolucion_origen,
       coalesce(d.validar = 'si', false) OR coalesce(d.categoria = 'descarte', false)
           OR p.tipo_ipp = 'pp_malformada' AS requiere_validacion,
       p.fuente_raw
FROM p
LEFT JOIN d ON d.clave = nullif(regexp_replace(lower(strip_accents(regexp_replace(p.parte, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '')
