-- One row per ruling named in a multi-valued cell; a cell with no part keeps
-- one row with a null part.
WITH s AS (
    SELECT row_id,
           list_filter(list_transform(regexp_split_to_array(coalesce(resolucion, ''), '(?i)[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*,[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+/[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+-[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+y[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+'),
                                      lambda x: regexp_replace(x, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                       lambda x: x <> '') AS parts
    FROM ruling_rows
), p AS (
    SELECT row_id, CAST(len(parts) AS INTEGER) AS n_partes,
           CASE WHEN len(parts) = 0 THEN [NULL::VARCHAR] ELSE parts END AS kept
    FROM s
)
SELECT row_id, CAST(unnest(range(len(kept))) AS INTEGER) AS parte_idx, unnest(kept) AS parte,
       n_partes, n_partes >= 2 AS multi
FROM p
