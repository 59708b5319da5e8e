-- Source generation of each ruling line from its workbook file name.
SELECT row_id,
       CASE regexp_extract(source_file, '([^/]*)$', 1)
           WHEN 'resoluciones_2017_2019.xlsx' THEN 'backfill_2017_2019'
           WHEN 'resoluciones_2020_2023a.xlsx' THEN 'backfill_2020_2023a'
           WHEN 'resoluciones_2023b_2026.xlsx' THEN 'raw_2023b_2026'
       END AS fuente_raw
FROM ruling_rows
