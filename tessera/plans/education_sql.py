"""SQL definition of the monthly education attribute."""

EDUCATION_ATTRIBUTE = """
WITH people AS (
  SELECT DISTINCT id FROM party_identity WHERE process_date = (SELECT max(process_date) FROM party_identity)),
reports AS (
  SELECT upper(sha256(lpad(trim(doc_type), 2, '0') || lpad(trim(doc_number), 15, '0'))) AS id, education_level, reported_at
  FROM education_reports WHERE report_month = DATE '2026-06-01' AND length(trim(doc_number)) BETWEEN 1 AND 15),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST, education_level DESC NULLS LAST) AS n
  FROM reports JOIN people USING (id))
SELECT DATE '2026-06-01' AS load_date, id, CASE education_level
    WHEN 'ANALFABETO/A' THEN 'Sin_educacion' WHEN 'PRIMARIA COMPLETA' THEN 'Primaria'
    WHEN 'SECUNDARIA COMPLETA' THEN 'Secundaria_c' WHEN 'SUPERIOR COMPLETA' THEN 'Universitaria_c'
    ELSE 'Sin categoria' END AS education
FROM ranked WHERE n = 1
"""
