-- Ruling date, year and month from a bare-year or ISO date cell.
WITH t AS (
    SELECT row_id,
           regexp_replace(anio_celda, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
    FROM ruling_rows
), y AS (
    SELECT row_id, s,
           CASE WHEN regexp_full_match(s, '\d+(\.0)?')
                     AND TRY_CAST(regexp_extract(s, '^(\d+)', 1) AS BIGINT) BETWEEN 2000 AND 2100
                THEN TRY_CAST(regexp_extract(s, '^(\d+)', 1) AS BIGINT) END AS bare_year
    FROM t
), d AS (
    SELECT row_id, bare_year,
           CASE WHEN bare_year IS NULL AND regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN coalesce(try_strptime(s, '%Y-%m-%d %H:%M:%S'), try_strptime(s, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(s, '%Y-%m-%d')) END AS ts
    FROM y
)
SELECT row_id, ts AS fecha_resolucion,
       coalesce(CAST(year(ts) AS BIGINT), bare_year) AS anio_resolucion,
       CAST(month(ts) AS BIGINT) AS mes_resolucion
FROM d
