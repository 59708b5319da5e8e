-- Intake lines with at least one of the five key fields present.
SELECT row_id, fecha_ingreso, ipp, delito
FROM case_intake
WHERE fecha_ingreso IS NOT NULL OR ipp IS NOT NULL OR tipo_tramite IS NOT NULL
   OR caratula_anonimizada IS NOT NULL OR delito IS NOT NULL
