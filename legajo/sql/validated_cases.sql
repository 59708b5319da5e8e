-- The validated cases table: kept intake lines with cleaned, rewritten and
-- standardised offence, legal flags, catalog match and standard procedure.
WITH i AS (
    SELECT row_id, regexp_replace(dependencia, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dependencia, regexp_replace(fecha_ingreso, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d,
           regexp_replace(ipp, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ipp, regexp_replace(tipo_tramite, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tipo_tramite_raw,
           regexp_replace(caratula_anonimizada, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS caratula_anonimizada, regexp_replace(responsable, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS responsable,
           regexp_replace(delito, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delito_raw
    FROM case_intake
    WHERE fecha_ingreso IS NOT NULL OR ipp IS NOT NULL OR tipo_tramite IS NOT NULL
       OR caratula_anonimizada IS NOT NULL OR delito IS NOT NULL
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                   THEN coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%dT%H:%M:%S'),
                                 try_strptime(d, '%Y-%m-%d')) END AS fecha_ingreso
    FROM i
), kept AS (
    SELECT *, CASE WHEN ct IN ('', 'nan', 'none', '#value!', '#valor!', 'sin delito', 's/', 's', '/', 'n/a', 'na') THEN NULL ELSE ct END AS t0,
           CASE WHEN cp IN ('', 'nan', 'none', 'n/a', 'na', 'sd', 's / d') THEN NULL ELSE cp END AS tipo_tramite_limpio
    FROM (SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(regexp_replace(lower(strip_accents(regexp_replace(delito_raw, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ';:()', '    '), '[{}\[\]\"''`]', '', 'g'), '\.{2,}', '.', 'g'), ',{2,}', ',', 'g'), '-{2,}', '-', 'g'), '\s*,\s*', ', ', 'g'), '\s*\.\s*', '. ', 'g'), '\s*-\s*', '-', 'g'), '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS ct, nullif(regexp_replace(regexp_replace(replace(translate(regexp_replace(lower(strip_accents(regexp_replace(tipo_tramite_raw, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ';:', '  '), '/', ' / '), '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS cp
          FROM dated WHERE year(fecha_ingreso) >= 2020)
), ruled AS (
    SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(t0, '\ben\s+tva\.?\b', ' tentativa ', 'g'), '\btva\.?\b', ' tentativa ', 'g'), '\ben\s+grado\s+de\s+tentativa\b', ' tentativa ', 'g'), '\bgrado\s+de\s+tentativa\b', ' tentativa ', 'g'), '\bx\b', ' por ', 'g'), '\bp/\s*', ' por ', 'g'), '\bres\.?\s*a\s*la\s*autoridad\b', ' resistencia a la autoridad ', 'g'), '\bau\b', ' autoridad ', 'g'), '\bdom\b', ' domicilio ', 'g'), '\bdomic\b', ' domicilio ', 'g'), '\bvehic\b', ' vehiculo ', 'g'), '\bvehicul\b', ' vehiculo ', 'g'), '\bvia publ\b', ' via publica ', 'g'), '\bvia pub\b', ' via publica ', 'g'), '\bhuto\b', ' hurto ', 'g'), '\bhurto rn\b', ' hurto ', 'g'), '\bhurto en entativa\b', ' hurto en tentativa ', 'g'), '\blesioens\b', ' lesiones ', 'g'), '\blesioes\b', ' lesiones ', 'g'), '\blesones\b', ' lesiones ', 'g'), '\blesioens leves\b', ' lesiones leves ', 'g'), '\blesiones levs\b', ' lesiones leves ', 'g'), '\blesones leves\b', ' lesiones leves ', 'g'), '\blesiones leves-amenazas\b', ' lesiones leves y amenazas ', 'g'), '\bamanazas\b', ' amenazas ', 'g'), '\bamenanzas\b', ' amenazas ', 'g'), '\bagrabado\b', ' agravado ', 'g'), '\bagrabada\b', ' agravada ', 'g'), '\bagvdo\b', ' agravado ', 'g'), '\bagdo\b', ' agravado ', 'g'), '\bpobaldo\b', ' poblado ', 'g'), '\bpro\b', ' por ', 'g'), '\bbehiculo\b', ' vehiculo ', 'g'), '\bpuvlica\b', ' publica ', 'g'), '\bcomercialiacion\b', ' comercializacion ', 'g'), '\bestupefefacientes\b', ' estupefacientes ', 'g'), '\bestupefaciones\b', ' estupefacientes ', 'g'), '\bdesobedencia\b', ' desobediencia ', 'g'), '\bexibiciones obsenas\b', ' exhibiciones obscenas ', 'g'), '\bestupef\b', ' estupefacientes ', 'g'), '\btenencia estupefacientes\b', ' tenencia de estupefacientes ', 'g'), '\btenencia de estupefacientes p/ comer\b', ' tenencia de estupefacientes con fines de comercializacion ', 'g'), '\btenencia de estupefacientes con fines de comerc\b', ' tenencia de estupefacientes con fines de comercializacion ', 'g'), '\btenencia de estupefacientes con fines de comer\b', ' tenencia de estupefacientes con fines de comercializacion ', 'g'), '\btenencia de estupefacientes con fines de com\b', ' tenencia de estupefacientes con fines de comercializacion ', 'g'), '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS delito_limpio FROM kept
), attempt AS (
    SELECT *, coalesce(regexp_matches(delito_limpio, '\btentativa\b'), false) AS tentativa,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(delito_limpio, '\ben\s+tentativa\b', '', 'g'), '\btentativa\b', '', 'g'), '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g') AS delito_sin_tentativa
    FROM ruled
), offence_dict AS (
    SELECT k, arg_min(nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_estandar, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), ''), entry_no) AS v
    FROM (SELECT *, nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_fuente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS k FROM offence_dictionary) WHERE k IS NOT NULL GROUP BY k
), bridge AS (
    SELECT k, arg_min(target, entry_no) AS target, arg_min(criterio_match, entry_no) AS criterio
    FROM (SELECT *, nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_estandar, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS k, nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(objetivo_ministerio, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS target FROM offence_bridge)
    WHERE k IS NOT NULL GROUP BY k
), catalog AS (
    SELECT k,
           nullif(array_to_string(list_sort(list_distinct(list(delito_descripcion))), ' | '), '') AS descripciones,
           nullif(array_to_string(list_sort(list_distinct(list(delito_articulo))), ' | '), '') AS articulos,
           nullif(array_to_string(list_sort(list_distinct(list(codigo_delito))), ' | '), '') AS codigos,
           count(DISTINCT codigo_delito) AS n_codigos
    FROM (SELECT *, nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(delito_descripcion, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS k FROM offence_catalog
          WHERE upper(regexp_replace(vigente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'SI')
    WHERE k IS NOT NULL GROUP BY k
), proc_dict AS (
    SELECT k, arg_min(nullif(regexp_replace(regexp_replace(replace(translate(regexp_replace(lower(strip_accents(regexp_replace(tramite_estandar, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ';:', '  '), '/', ' / '), '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), ''), entry_no) AS v
    FROM (SELECT *, nullif(regexp_replace(regexp_replace(replace(translate(regexp_replace(lower(strip_accents(regexp_replace(tramite_fuente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ';:', '  '), '/', ' / '), '\s+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '') AS k FROM procedure_dictionary) WHERE k IS NOT NULL GROUP BY k
), std AS (
    SELECT a.*, coalesce(od.v, nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(a.delito_sin_tentativa, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), ''), 'delito_no_informado') AS std,
           coalesce(a.delito_sin_tentativa IN ('amparo', 'habeas corpus'), false) AS es_proceso_especial
    FROM attempt a LEFT JOIN offence_dict od ON od.k = nullif(regexp_replace(regexp_replace(lower(strip_accents(regexp_replace(a.delito_sin_tentativa, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[ .,\-_/]+|[ .,\-_/]+$', '', 'g'), '')
)
SELECT s.row_id, s.dependencia, s.fecha_ingreso, CAST(year(s.fecha_ingreso) AS BIGINT) AS anio, s.ipp,
       s.tipo_tramite_raw, s.tipo_tramite_limpio,
       coalesce(CASE WHEN regexp_matches(s.tipo_tramite_limpio, 'declinatoria|delinatoria') THEN 'declinatoria_de_competencia'
                     WHEN regexp_matches(s.tipo_tramite_limpio, '^remite a|^radicacion') THEN 'competencia'
                     WHEN regexp_matches(s.tipo_tramite_limpio, 'elevacion|requisitoria') THEN
                         CASE WHEN regexp_matches(s.tipo_tramite_limpio, '\bsjp\b') THEN 'elevacion_a_juicio_ofrece_sjp'
                              ELSE 'elevacion_a_juicio' END END,
                pd.v, s.tipo_tramite_limpio) AS tipo_tramite_estandar,
       s.caratula_anonimizada, s.responsable, s.delito_raw, s.delito_limpio, s.delito_sin_tentativa,
       s.std AS delito_estandar,
       CASE WHEN s.std = 'delito_no_informado' THEN 'no' ELSE 'si' END AS delito_informado,
       s.tentativa, s.es_proceso_especial,
       f.agravado_flag, f.agravante_poblado_banda, f.agravante_arma, f.agravante_escalamiento, f.agravante_efraccion,
       f.agravante_vehiculo_via_publica,
       f.agravado_flag AND NOT (f.agravante_poblado_banda OR f.agravante_arma OR f.agravante_escalamiento
                                OR f.agravante_efraccion OR f.agravante_vehiculo_via_publica) AS agravante_no_especificado,
       NOT s.es_proceso_especial AND coalesce(regexp_matches(s.std, ',|\s+y\s+'), false)
           AND NOT coalesce(s.std IN ('robo agravado en poblado y en banda', 'robo agravado arma no apta en poblado y en banda', 'robo agravado por el uso de arma', 'robo agravado por el uso de arma de fuego', 'robo agravado por uso de arma no apta', 'robo agravado por efraccion', 'robo agravado por escalamiento', 'robo agravado de vehiculo dejado en la via publica', 'hurto agravado de vehiculo dejado en la via publica', 'hurto agravado por escalamiento'), false) AS posible_delito_multiple,
       b.target AS objetivo_ministerio, c.descripciones AS descripcion_ministerio, c.articulos AS articulo_ministerio,
       c.codigos AS codigo_delito_ministerio,
       CASE WHEN s.es_proceso_especial THEN 'proceso_especial'
            WHEN s.std = 'delito_no_informado' THEN 'sin_delito_informado'
            WHEN b.criterio = 'sin_equivalencia_definida' THEN 'sin_equivalencia_definida'
            WHEN coalesce(c.n_codigos, 0) = 1 THEN 'match_univoco'
            WHEN coalesce(c.n_codigos, 0) > 1 THEN 'match_ambiguo'
            WHEN b.target IS NULL THEN 'sin_equivalencia_definida'
            ELSE 'sin_match' END AS estado_match_ministerio
FROM std s
LEFT JOIN (SELECT row_id, coalesce(regexp_matches(std, '\bagravad[oa]s?\b|\bcalificad[oa]s?\b'), false) AS agravado_flag,
                  coalesce(regexp_matches(std, 'poblado y en banda|despoblado y banda'), false) AS agravante_poblado_banda,
       coalesce(regexp_matches(std, 'arma'), false) AS agravante_arma,
       coalesce(regexp_matches(std, 'escalamiento'), false) AS agravante_escalamiento,
       coalesce(regexp_matches(std, 'efraccion'), false) AS agravante_efraccion,
       coalesce(regexp_matches(std, 'vehiculo.*via publica|de vehiculo'), false) AS agravante_vehiculo_via_publica
           FROM std) f USING (row_id)
LEFT JOIN bridge b ON b.k = s.std
LEFT JOIN catalog c ON c.k = b.target
LEFT JOIN proc_dict pd ON pd.k = s.tipo_tramite_limpio
