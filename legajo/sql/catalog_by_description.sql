-- Catalog in force collapsed per cleaned description: distinct descriptions,
-- articles, codes and types joined with ' | ', and the number of codes.
WITH f AS (
    SELECT *,
           nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_descripcion, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                                '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS clave
    FROM offence_catalog
    WHERE upper(regexp_replace(vigente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'SI'
)
SELECT clave,
       nullif(array_to_string(list_sort(list_distinct(list(delito_descripcion))), ' | '), '') AS descripciones,
       nullif(array_to_string(list_sort(list_distinct(list(delito_articulo))), ' | '), '') AS articulos,
       nullif(array_to_string(list_sort(list_distinct(list(codigo_delito))), ' | '), '') AS codigos,
       nullif(array_to_string(list_sort(list_distinct(list(tipo))), ' | '), '') AS tipos,
       CAST(count(DISTINCT codigo_delito) AS BIGINT) AS n_codigos
FROM f
WHERE clave IS NOT NULL
GROUP BY clave
