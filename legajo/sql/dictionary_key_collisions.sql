-- Cleaned dictionary keys shared by more than one row, with their entry numbers.
WITH k AS (
    SELECT 'delitos' AS diccionario, entry_no,
           nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_fuente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                                '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS clave
    FROM offence_dictionary
    UNION ALL
    SELECT 'ministerio', entry_no,
           nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_estandar, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                                '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '')
    FROM offence_bridge
    UNION ALL
    SELECT 'tramites', entry_no,
           nullif(regexp_replace(regexp_replace(replace(translate(regexp_replace(lower(strip_accents(regexp_replace(tramite_fuente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                                                                 '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ';:', '  '), '/', ' / '),
                                                '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '')
    FROM procedure_dictionary
    UNION ALL
    SELECT 'resoluciones', entry_no,
           nullif(regexp_replace(lower(strip_accents(regexp_replace(token_normalizado, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))),
                                 '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '')
    FROM ruling_dictionary
)
SELECT diccionario, clave, CAST(count(*) AS BIGINT) AS n_filas, list(entry_no ORDER BY entry_no) AS entry_nos
FROM k
WHERE clave IS NOT NULL
GROUP BY diccionario, clave
HAVING count(*) > 1
