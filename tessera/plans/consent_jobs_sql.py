"""Reference SQL (DuckDB dialect) for the consent event table and current consent status.

Run-time columns (``load_date``, ``creation_user``) are left out: they differ per run.
"""

# Batches of every file date: per file date, newest event per (party, transaction)
# among rows with both keys, identity of the newest snapshot, two companies.
CONSENT_BATCHES = r"""
WITH l AS (
  SELECT *, CAST(strptime(regexp_extract(file_name, 'landing/consent/([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS fd
  FROM consent_landing WHERE party_id IS NOT NULL AND consent_transaction_id IS NOT NULL),
d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fd, party_id, consent_transaction_id ORDER BY
      consent_date_time DESC NULLS LAST, consent_type DESC NULLS LAST, consent_id DESC NULLS LAST,
      consent_date DESC NULLS LAST, process_date DESC NULLS LAST, itc_company_id DESC NULLS LAST,
      itc_company_name DESC NULLS LAST, business_unit_id DESC NULLS LAST, business_unit DESC NULLS LAST,
      consent_id DESC NULLS LAST, documento_legal_id DESC NULLS LAST, approval_channel_id DESC NULLS LAST,
      approval_channel_name DESC NULLS LAST, employee_id DESC NULLS LAST, place_id DESC NULLS LAST,
      consent_type DESC NULLS LAST, consent_date DESC NULLS LAST, consent_date_time DESC NULLS LAST,
      signed_document DESC NULLS LAST) AS rn FROM l) WHERE rn = 1),
i AS (
  SELECT party_id, itc_company_id, id FROM (SELECT *, row_number() OVER (PARTITION BY party_id, itc_company_id
      ORDER BY process_date DESC NULLS LAST, load_date DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM party_identity WHERE party_id IS NOT NULL AND itc_company_id IS NOT NULL) WHERE rn = 1),
b AS (
  SELECT d.fd,
    CASE WHEN regexp_full_match(d.process_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d.process_date AS DATE) END AS process_date,
    d.itc_company_id, d.itc_company_name, d.business_unit_id, d.business_unit,
    d.consent_transaction_id AS conset_transaction_id, d.party_id AS customer_id, i.id, d.consent_id AS conset_id,
    d.documento_legal_id, d.approval_channel_id, d.employee_id, d.place_id, d.consent_type,
    CASE WHEN regexp_full_match(d.consent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d.consent_date AS DATE) END AS consent_date,
    d.signed_document, 'LPDP' AS record_source,
    CAST(NULL AS BIGINT) AS dq_flag_ind, CAST(NULL AS VARCHAR) AS dq_control_msg, CAST(NULL AS VARCHAR) AS dq_config_id
  FROM d JOIN i ON d.party_id = i.party_id AND d.itc_company_id = i.itc_company_id
  WHERE d.itc_company_id IN ('015', '1015'))
"""

# Event rows after loading every file date in order: the newest file date wins each
# (company, event date).
CONSENT_EVENTS = CONSENT_BATCHES + r"""
, w AS (SELECT itc_company_id, consent_date, max(fd) AS fd FROM b GROUP BY ALL)
SELECT b.* EXCLUDE (fd) FROM b JOIN w ON b.itc_company_id = w.itc_company_id
  AND b.consent_date IS NOT DISTINCT FROM w.consent_date AND b.fd = w.fd
"""

# One day's load into an empty table: that file date's batch.
DAILY_CONSENT_LOAD = CONSENT_BATCHES + r"""
SELECT b.* EXCLUDE (fd) FROM b WHERE fd = DATE '2026-03-15'
"""

CURRENT_CONSENT_STATUS = r"""
WITH e AS (""" + CONSENT_EVENTS + r"""),
c AS (SELECT * FROM e WHERE conset_id = 'CP_2' AND id IS NOT NULL AND consent_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id, itc_company_id ORDER BY consent_date DESC,
        conset_transaction_id DESC NULLS LAST, consent_type DESC NULLS LAST) AS rn,
        COUNT(*) OVER (PARTITION BY id, itc_company_id) AS n FROM c)
SELECT id, itc_company_id, consent_type AS last_decision, consent_date AS last_consent_date,
  conset_transaction_id AS last_transaction_id, COALESCE(consent_type = 'otorgado', false) AS is_granted, n AS events
FROM r WHERE rn = 1
"""

# Periods of held consent: every withdrawal closes the grants since the withdrawal before it.
CONSENT_GRANT_HISTORY = CONSENT_BATCHES + r"""
, e AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY customer_id, conset_transaction_id ORDER BY fd DESC) = 1),
o AS (SELECT id, itc_company_id, consent_date, consent_type = 'otorgado' AS is_grant, row_number() OVER (
        PARTITION BY id, itc_company_id ORDER BY consent_date, conset_transaction_id, consent_type) AS n
      FROM e WHERE conset_id = 'CP_2' AND id IS NOT NULL AND consent_date IS NOT NULL
        AND consent_type IN ('otorgado', 'rechazado', 'revocado')),
g AS (SELECT g.id, g.itc_company_id, g.consent_date,
        (SELECT min(w.n) FROM o w WHERE w.id = g.id AND w.itc_company_id = g.itc_company_id
           AND NOT w.is_grant AND w.n > g.n) AS ends
      FROM o g WHERE is_grant),
p AS (SELECT id, itc_company_id, ends, min(consent_date) AS granted_on, count(*) AS grants FROM g GROUP BY ALL)
SELECT p.id, p.itc_company_id,
  CAST(row_number() OVER (PARTITION BY p.id, p.itc_company_id ORDER BY p.ends NULLS LAST) AS INTEGER) AS period,
  p.granted_on, o.consent_date AS withdrawn_on, p.grants,
  CAST(greatest(0, date_diff('day', p.granted_on, coalesce(o.consent_date, DATE '2026-06-30'))) AS INTEGER) AS days_held
FROM p LEFT JOIN o ON o.id = p.id AND o.itc_company_id = p.itc_company_id AND o.n = p.ends
"""

# Quality of the event table under the active consent-event rules as the rules table
# holds them today (run-specific columns left out).
CONSENT_EVENT_QUALITY = r"""
WITH e AS (""" + CONSENT_EVENTS + r"""),
t AS (SELECT COUNT(*) AS n FROM e),
inv AS (
  SELECT 'DQ-EVT-001' AS dq_config_id, COUNT(*) FILTER (WHERE id IS NULL) AS k FROM e
  UNION ALL SELECT 'DQ-EVT-002', COUNT(*) FILTER (WHERE consent_date IS NULL) FROM e
  UNION ALL SELECT 'DQ-EVT-003', (SELECT COUNT(*) FROM (SELECT 1 FROM e
      GROUP BY itc_company_id, consent_date, conset_transaction_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'DQ-EVT-004', COUNT(*) FILTER (WHERE consent_type IS NULL OR consent_type NOT IN ('otorgado', 'rechazado')) FROM e
  UNION ALL SELECT 'DQ-EVT-005', COUNT(*) FILTER (WHERE conset_id IS NULL
      OR conset_id NOT IN ('CP_1', 'CP_2', 'CP_3', 'CP_4')) FROM e),
thr(dq_config_id, th) AS (VALUES ('DQ-EVT-001', 100.0), ('DQ-EVT-002', 100.0), ('DQ-EVT-003', 100.0),
                                 ('DQ-EVT-004', 99.0), ('DQ-EVT-005', 98.0)),
s AS (SELECT inv.dq_config_id, t.n, inv.k,
        CASE WHEN t.n = 0 THEN 100.0 ELSE round(100.0 * (t.n - inv.k) / t.n, 2) END AS pct, thr.th
      FROM inv, t, thr WHERE inv.dq_config_id = thr.dq_config_id)
SELECT dq_config_id, DATE '2026-06-30' AS process_date, n AS total_records, n - k AS valid_records,
  k AS invalid_records, pct AS pct_compliance,
  CASE WHEN pct >= th THEN 'pass' WHEN pct >= th - 5 THEN 'warn' ELSE 'fail' END AS dq_status
FROM s
"""

FLAG_EVENT_ROWS = r"""
WITH e AS (""" + CONSENT_EVENTS + r"""),
f AS (SELECT e.*, list_filter([
    CASE WHEN id IS NULL THEN {'i': 'DQ-EVT-001', 'n': 'id not null'} END,
    CASE WHEN consent_date IS NULL THEN {'i': 'DQ-EVT-002', 'n': 'consent_date not null'} END,
    CASE WHEN COUNT(*) OVER (PARTITION BY itc_company_id, consent_date, conset_transaction_id) > 1
         THEN {'i': 'DQ-EVT-003', 'n': 'no repeated transaction per company and date'} END,
    CASE WHEN consent_type IS NULL OR consent_type NOT IN ('otorgado', 'rechazado')
         THEN {'i': 'DQ-EVT-004', 'n': 'decision in allowed values'} END,
    CASE WHEN conset_id IS NULL OR conset_id NOT IN ('CP_1', 'CP_2', 'CP_3', 'CP_4')
         THEN {'i': 'DQ-EVT-005', 'n': 'purpose code in catalog'} END], lambda x: x IS NOT NULL) AS failed FROM e)
SELECT f.* EXCLUDE (failed, dq_flag_ind, dq_control_msg, dq_config_id),
  CAST(CASE WHEN len(failed) > 0 THEN 1 ELSE 0 END AS BIGINT) AS dq_flag_ind,
  CASE WHEN len(failed) > 0 THEN array_to_string(list_transform(failed, lambda x: x.n), '; ') END AS dq_control_msg,
  CASE WHEN len(failed) > 0 THEN array_to_string(list_transform(failed, lambda x: x.i), ',') END AS dq_config_id
FROM f
"""

CONSENT_INTEGRITY_GATE = r"""
WITH l AS (SELECT * FROM consent_landing WHERE contains(file_name, 'landing/consent/20260315/')),
lc AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE party_id IS NULL OR consent_transaction_id IS NULL) AS nulls,
         (SELECT COUNT(*) FROM (SELECT DISTINCT party_id, consent_transaction_id FROM l
          WHERE party_id IS NOT NULL AND consent_transaction_id IS NOT NULL)) AS keys FROM l),
ic AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE party_id IS NULL OR itc_company_id IS NULL) AS nulls,
         (SELECT COUNT(*) FROM (SELECT DISTINCT party_id, itc_company_id FROM party_identity
          WHERE party_id IS NOT NULL AND itc_company_id IS NOT NULL)) AS keys FROM party_identity)
SELECT 'RI-001' AS rule_code, 'consent_landing' AS source_id, 'freshness' AS check_type, 'stop' AS check_action,
  CASE WHEN rows = 0 THEN 'FAILED' ELSE 'PASSED' END AS integrity_status, CAST(CASE WHEN rows = 0 THEN 1 ELSE 0 END AS INT) AS stop_flag,
  rows AS rows_evaluated, CAST(0 AS BIGINT) AS rows_affected,
  CASE WHEN rows = 0 THEN 'no rows in consent_landing for the day' ELSE '' END AS stop_reason FROM lc
UNION ALL SELECT 'RI-002', 'consent_landing', 'duplicates', 'exclude', CASE WHEN rows - nulls - keys = 0 THEN 'PASSED' ELSE 'FAILED' END,
  0, rows, rows - nulls - keys, '' FROM lc
UNION ALL SELECT 'RI-003', 'consent_landing', 'null_key', 'exclude', CASE WHEN nulls = 0 THEN 'PASSED' ELSE 'FAILED' END,
  0, rows, nulls, '' FROM lc
UNION ALL SELECT 'RI-004', 'party_identity', 'duplicates', 'exclude', CASE WHEN rows - nulls - keys = 0 THEN 'PASSED' ELSE 'FAILED' END,
  0, rows, rows - nulls - keys, '' FROM ic
UNION ALL SELECT 'RI-005', 'party_identity', 'null_key', 'exclude', CASE WHEN nulls = 0 THEN 'PASSED' ELSE 'FAILED' END,
  0, rows, nulls, '' FROM ic
"""

# Grant rows of the whole event table (run-time columns left out).
GRANTED_CONSENTS = r"""
WITH e AS (""" + CONSENT_EVENTS + r""")
SELECT process_date, itc_company_id, itc_company_name, business_unit_id, business_unit, id, documento_legal_id,
  approval_channel_id, CAST(NULL AS VARCHAR) AS approval_channel_name, employee_id, place_id, consent_date,
  signed_document, 'LPDP' AS record_source, CAST(NULL AS BIGINT) AS dq_flag_ind,
  CAST(NULL AS VARCHAR) AS dq_control_msg, CAST(NULL AS VARCHAR) AS dq_config_id
FROM e WHERE conset_id = 'CP_2' AND consent_type = 'otorgado' AND itc_company_id IN ('015', '1015')
"""
