-- Standard column of every landed workbook header, by workbook kind.
WITH h AS (
    SELECT header_id, source_file, col_pos, header_text,
           regexp_extract(source_file, '([^/]*)$', 1) AS file_name,
           regexp_replace(regexp_replace(replace(lower(strip_accents(regexp_replace(header_text, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), '°', 'n'),
                                         '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS folded
    FROM sheet_headers
)
SELECT header_id, source_file, col_pos, folded,
       CASE
           WHEN starts_with(file_name, 'registro_') THEN
               CASE folded WHEN 'fecha de ingreso' THEN 'fecha_ingreso' WHEN 'ipp' THEN 'ipp'
                           WHEN 'tipo tramite' THEN 'tipo_tramite' WHEN 'caratula anonimizada' THEN 'caratula_anonimizada'
                           WHEN 'responsable' THEN 'responsable' WHEN 'delito' THEN 'delito'
                           WHEN 'observaciones' THEN 'observaciones' END
           WHEN starts_with(file_name, 'resoluciones_') THEN
               CASE header_text WHEN 'Año' THEN 'fecha_o_anio' WHEN 'IPP' THEN 'ipp_original'
                                WHEN 'RESOLUCION' THEN 'resolucion_raw' WHEN 'IPP  Normalizada' THEN 'ipp_normalizada_fuente' END
           WHEN starts_with(file_name, 'indicadores') THEN
               CASE folded WHEN 'departamento' THEN 'departamento' WHEN 'dependencia' THEN 'dependencia'
                           WHEN 'ano' THEN 'anio' WHEN 'mes' THEN 'mes' WHEN 'dimension' THEN 'dimension'
                           WHEN 'indicador' THEN 'indicador' WHEN 'valor' THEN 'valor' END
       END AS columna
FROM h
