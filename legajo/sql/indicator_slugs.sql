-- Slug of each indicator label: folded, lower-cased, notes in parentheses
-- dropped, other runs of non-alphanumerics as one underscore, edges trimmed.
SELECT row_id,
       nullif(trim(regexp_replace(regexp_replace(lower(strip_accents(indicador)), '\([^)]*\)', '', 'g'),
                                  '[^a-z0-9]+', '_', 'g'), '_'), '') AS indicador_slug
FROM indicator_rows
