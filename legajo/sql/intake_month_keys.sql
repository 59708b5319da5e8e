-- Calendar month of every kept, dated intake line.
WITH t AS (
    SELECT row_id, regexp_replace(fecha_ingreso, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d
    FROM case_intake
    WHERE fecha_ingreso IS NOT NULL OR ipp IS NOT NULL OR tipo_tramite IS NOT NULL
       OR caratula_anonimizada IS NOT NULL OR delito IS NOT NULL
), p AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(d, '%Y-%m-%d')) END AS ts
    FROM t
)
SELECT row_id, CAST(date_trunc('month', ts) AS DATE) AS mes_inicio, strftime(ts, '%Y-%m') AS periodo,
       CAST(year(ts) AS BIGINT) AS anio, CAST(month(ts) AS BIGINT) AS mes
FROM p
WHERE year(ts) >= 2020
