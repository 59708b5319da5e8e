-- Catalog rows whose vigente, trimmed of white space and upper-cased, is SI.
SELECT entry_no, delito_descripcion, delito_articulo, codigo_delito, tipo, vigente
FROM offence_catalog
WHERE upper(regexp_replace(vigente, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'SI'
