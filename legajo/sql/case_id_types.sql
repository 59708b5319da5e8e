-- Identifier type of every typed intake case id, first rule wins.
WITH t AS (
    SELECT row_id,
           regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
    FROM case_intake
)
SELECT row_id,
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
       END AS tipo_ipp
FROM t
