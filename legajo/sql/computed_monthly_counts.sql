-- Computed monthly counts per court: opened cases (kept intake lines by
-- intake month), dated ruling parts and dated closing ruling parts.
WITH i AS (
    SELECT regexp_replace(dependencia, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dependencia,
           regexp_replace(fecha_ingreso, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d
    FROM case_intake
    WHERE fecha_ingreso IS NOT NULL OR ipp IS NOT NULL OR tipo_tramite IS NOT NULL
       OR caratula_anonimizada IS NOT NULL OR delito IS NOT NULL
), ic AS (
    SELECT dependencia,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(d, '%Y-%m-%d')) END AS ts
    FROM i
), opened AS (
    SELECT dependencia, strftime(ts, '%Y-%m') AS periodo, 'causas_ingresadas' AS serie, CAST(count(*) AS BIGINT) AS valor
    FROM ic WHERE year(ts) >= 2020
    GROUP BY 1, 2
), r AS (
    SELECT regexp_replace(dependencia, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dependencia,
           regexp_replace(anio_celda, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cell,
           list_filter(list_transform(regexp_split_to_array(coalesce(resolucion, ''), '(?i)[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*,[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+/[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+-[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+y[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+'),
                                      lambda x: regexp_replace(x, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                       lambda x: x <> '') AS parts
    FROM ruling_rows
), rd AS (
    SELECT dependencia, parts,
           CASE WHEN NOT (regexp_full_match(cell, '\d+(\.0)?')
                          AND TRY_CAST(regexp_extract(cell, '^(\d+)', 1) AS BIGINT) BETWEEN 2000 AND 2100)
                     AND regexp_full_match(cell, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), try_strptime(cell, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(cell, '%Y-%m-%d')) END AS fecha
    FROM r
), p AS (
    SELECT dependencia, fecha, unnest(CASE WHEN len(parts) = 0 THEN [NULL::VARCHAR] ELSE parts END) AS parte
    FROM rd WHERE fecha IS NOT NULL
), dic AS (
    SELECT nullif(regexp_replace(lower(strip_accents(regexp_replace(token_normalizado, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '') AS clave,
           arg_min(categoria, entry_no) AS categoria
    FROM ruling_dictionary
    GROUP BY 1
), pc AS (
    SELECT p.dependencia, strftime(p.fecha, '%Y-%m') AS periodo, coalesce(dic.categoria, 'sin_match') AS cat
    FROM p LEFT JOIN dic ON dic.clave IS NOT NULL
        AND dic.clave = nullif(regexp_replace(lower(strip_accents(regexp_replace(p.parte, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '')
), rulings AS (
    SELECT dependencia, periodo, CAST(count(*) AS BIGINT) AS tramites,
           CAST(count(*) FILTER (WHERE cat IN ('cierre de proceso', 'salida alternativa', 'elevacion a juicio',
                                               'competencia', 'medida de seguridad', 'medidas alternativas')) AS BIGINT) AS cierres
    FROM pc GROUP BY 1, 2
)
SELECT * FROM opened
UNION ALL SELECT dependencia, periodo, 'tramites_de_resoluciones', tramites FROM rulings
UNION ALL SELECT dependencia, periodo, 'causas_finalizadas', cierres FROM rulings WHERE cierres > 0
