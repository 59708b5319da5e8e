-- Non-blank intake lines dated 2020 or later, text trimmed, date parsed.
WITH t AS (
    SELECT *, regexp_replace(fecha_ingreso, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d
    FROM case_intake
    WHERE fecha_ingreso IS NOT NULL OR ipp IS NOT NULL OR tipo_tramite IS NOT NULL
       OR caratula_anonimizada IS NOT NULL OR delito IS NOT NULL
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(d, '%Y-%m-%d')) END AS ts
    FROM t
)
SELECT row_id, ts AS fecha_ingreso, CAST(year(ts) AS BIGINT) AS anio,
       regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ipp,
       regexp_replace(tipo_tramite, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tipo_tramite,
       regexp_replace(caratula_anonimizada, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS caratula_anonimizada,
       regexp_replace(responsable, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS responsable,
       regexp_replace(delito, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delito,
       regexp_replace(delito, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delito_raw,
       regexp_replace(tipo_tramite, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tipo_tramite_raw
FROM p
WHERE year(ts) >= 2020
