"""Reference SQL (DuckDB dialect) for person-data and card jobs, used to cross-check them."""

LATEST_IDENTITY_SNAPSHOT = r"""
SELECT * FROM party_identity WHERE process_date = (SELECT max(process_date) FROM party_identity)
"""

PERSON_HASH_IDS = r"""
WITH p AS (SELECT DISTINCT id, doc_type, doc_number FROM person_profile),
h AS (SELECT *, CASE WHEN doc_type IS NOT NULL AND doc_number IS NOT NULL AND length(trim(doc_number)) BETWEEN 1 AND 15
        THEN upper(sha256(lpad(trim(doc_type), 2, '0') || lpad(trim(doc_number), 15, '0'))) END AS person_hash FROM p)
SELECT id, doc_type, doc_number, person_hash, person_hash IS NOT NULL AS is_valid,
  COALESCE(person_hash = id, false) AS matches_id FROM h
"""

BEST_CONTACT_PER_CUSTOMER = r"""
WITH c AS (SELECT *, CASE source WHEN 'BANK_CRM' THEN 1 WHEN 'ECOMMERCE' THEN 2 WHEN 'STORE_FORM' THEN 3
                               WHEN 'CALL_CENTER' THEN 4 ELSE 99 END AS prio
           FROM contact_points WHERE contact_value IS NOT NULL AND NOT opt_out AND COALESCE(is_valid, true)),
r AS (SELECT *, row_number() OVER (PARTITION BY id, contact_type ORDER BY prio, updated_at DESC NULLS LAST,
                                   contact_value DESC) AS rn FROM c)
SELECT id, contact_type, CASE WHEN contact_type = 'EMAIL' THEN lower(trim(contact_value)) ELSE trim(contact_value) END
  AS contact_value, source, updated_at FROM r WHERE rn = 1
"""

LINK_PROFILE = r"""
WITH d AS (SELECT persona_1 AS person, persona_2 AS other, relation_type, strength, last_seen FROM link_pairs
           UNION ALL SELECT persona_2, persona_1, relation_type, strength, last_seen FROM link_pairs),
e AS (SELECT * FROM d WHERE person <> other)
SELECT person, COUNT(DISTINCT other) AS neighbours,
  COUNT(DISTINCT other) FILTER (WHERE relation_type = 'CONYUGE') AS conyuge,
  COUNT(DISTINCT other) FILTER (WHERE relation_type = 'PADRE_HIJO') AS padre_hijo,
  COUNT(DISTINCT other) FILTER (WHERE relation_type = 'HERMANOS') AS hermanos,
  COUNT(DISTINCT other) FILTER (WHERE relation_type = 'COMPANEROS_TRABAJO') AS companeros_trabajo,
  COUNT(DISTINCT other) FILTER (WHERE relation_type = 'VECINOS') AS vecinos,
  COUNT(DISTINCT other) FILTER (WHERE relation_type = 'OTRO') AS otro,
  ['BAJO', 'MEDIO', 'ALTA'][max(CASE strength WHEN 'BAJO' THEN 1 WHEN 'MEDIO' THEN 2 WHEN 'ALTA' THEN 3 END)] AS max_strength,
  max(last_seen) AS last_seen
FROM e GROUP BY person
"""

MERCHANT_CANONICAL_NAMES = r"""
WITH m AS (SELECT merchant_name, COUNT(*) AS rows FROM card_spend GROUP BY ALL),
k AS (SELECT *, trim(regexp_replace(regexp_replace(upper(merchant_name), '[^A-ZÑ ]', '', 'g'), ' +', ' ', 'g')) AS key FROM m),
s(key, target) AS (VALUES ('FARM SOL', 'FARMACIA SOL'), ('T NOVA', 'TIENDAS NOVA'), ('HOGARPLUS', 'HOGAR PLUS'))
SELECT merchant_name, k.key, COALESCE(s.target, merchant_name) AS canonical, s.key IS NOT NULL AS replaced, rows
FROM k LEFT JOIN s USING (key)
"""

PAYROLL_EMPLOYER_MATCH = r"""
WITH n(name) AS (VALUES ('ACME SAC'), ('FARMACIA SOL'), ('TIENDAS NOVA'))
SELECT c.id, n.name, COUNT(*) AS movements, COUNT(*) FILTER (WHERE c.amount < 0) AS credits
FROM card_spend c JOIN n ON contains(upper(c.merchant_name), upper(n.name))
WHERE c.id IS NOT NULL GROUP BY ALL
"""

MERCHANT_LABEL_MATCH = r"""
WITH k AS (SELECT trim(regexp_replace(regexp_replace(upper(merchant_name), '[^A-ZÑ ]', '', 'g'), ' +', ' ', 'g')) AS key,
                  COUNT(*) AS rows FROM card_spend GROUP BY 1),
n(label) AS (VALUES ('FARMACIA SOL'), ('TIENDAS NOVA'), ('HOGAR PLUS'), ('SUPERMERCADO ALBA'), ('ELECTRO ORION')),
d AS (SELECT k.key, n.label, levenshtein(k.key, n.label) AS dist FROM k, n),
b AS (SELECT key, arg_min(label, (dist, label)) AS label, min(dist) AS dist FROM d GROUP BY key)
SELECT key,
  CASE WHEN dist <= 2 THEN label END AS label,
  CASE WHEN dist = 0 THEN 'exact' WHEN dist <= 2 THEN 'approximate' ELSE 'none' END AS method,
  CASE WHEN dist <= 2 THEN CAST(dist AS INT) END AS distance, rows
FROM b JOIN k USING (key)
"""

PSEUDONYMIZED_PROFILES = r"""
WITH p AS (SELECT *, CASE WHEN doc_type IS NOT NULL AND doc_number IS NOT NULL AND length(trim(doc_number)) BETWEEN 1 AND 15
             THEN upper(sha256(lpad(trim(doc_type), 2, '0') || lpad(trim(doc_number), 15, '0'))) END AS h FROM person_profile),
i AS (SELECT * FROM party_identity WHERE process_date = (SELECT max(process_date) FROM party_identity)
        AND party_id IS NOT NULL AND id IS NOT NULL)
SELECT i.party_id, i.itc_company_id, CAST(year(p.birth_date) AS INT) AS birth_year, p.gender, p.district, p.updated_at
FROM p JOIN i ON p.h = i.id
"""

PROFILE_EMAIL_REFRESH = r"""
WITH s AS (SELECT id, arg_max(contact_value, (updated_at, contact_value)) AS v FROM contact_points
           WHERE contact_type = 'EMAIL' AND is_valid AND NOT opt_out AND contact_value IS NOT NULL GROUP BY id)
SELECT p.id, p.doc_type, p.doc_number, p.first_name, p.last_name, p.birth_date, p.gender,
  CASE WHEN s.id IS NOT NULL THEN lower(trim(s.v)) ELSE p.email END AS email,
  p.phone, p.address, p.district, p.updated_at, s.id IS NOT NULL AS email_updated
FROM person_profile p LEFT JOIN s USING (id)
"""

LANDING_FILE_INVENTORY = r"""
WITH l AS (SELECT file_name, CASE WHEN regexp_full_match(consent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  THEN TRY_CAST(consent_date AS DATE) END AS d FROM consent_landing),
f AS (SELECT file_name, CAST(strptime(regexp_extract(file_name, 'landing/consent/([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS file_date,
        COUNT(*) AS rows, COUNT(*) FILTER (WHERE d IS NULL) AS bad_dates, COUNT(DISTINCT d) AS event_dates,
        min(d) AS min_event_date, max(d) AS max_event_date FROM l GROUP BY file_name)
SELECT *, CAST(file_date - min_event_date AS INT) AS max_lag_days FROM f
"""


def _with_events(body: str) -> str:
    from tessera.plans.consent_jobs_sql import CONSENT_EVENTS
    from tessera.plans.retail_reports_sql import SALES_LINES
    return SALES_LINES + ", e AS (" + CONSENT_EVENTS + ")" + body


_STATUS = r"""
, c AS (SELECT * FROM e WHERE conset_id = 'CP_2' AND id IS NOT NULL AND consent_date IS NOT NULL),
st AS (SELECT id, itc_company_id, consent_type FROM (SELECT *, row_number() OVER (PARTITION BY id, itc_company_id
        ORDER BY consent_date DESC, conset_transaction_id DESC NULLS LAST, consent_type DESC NULLS LAST) AS rn FROM c)
       WHERE rn = 1),
holders AS (SELECT DISTINCT id FROM st WHERE consent_type = 'otorgado')
"""

BUYERS_WITHOUT_CONSENT = _with_events(r"""
, g AS (SELECT DISTINCT id FROM e WHERE conset_id = 'CP_2' AND consent_type = 'otorgado' AND id IS NOT NULL)
SELECT id, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM sl
WHERE id IS NOT NULL AND year(transaction_date) = 2026 AND id NOT IN (SELECT id FROM g) GROUP BY id
""")

CONSENTING_BUYERS = _with_events(_STATUS + r"""
SELECT id, COUNT(*) AS lines, COUNT(DISTINCT transaction_ticket) AS tickets, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM sl WHERE id IN (SELECT id FROM holders) AND year(transaction_date) = 2026 GROUP BY id
""")

MARKETING_AUDIENCE = _with_events(_STATUS + r"""
, a AS (SELECT id, SUM(amount) AS amount FROM sl
        WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY id HAVING SUM(amount) > 0),
t1 AS (SELECT AVG(CAST(amount AS DOUBLE)) FILTER (WHERE amount < 10000) AS t1 FROM a),
t2 AS (SELECT AVG(CAST(amount AS DOUBLE)) FILTER (WHERE amount > t1.t1 AND amount < 10000) AS t2 FROM a, t1),
tiers AS (SELECT id, CASE WHEN amount >= t2 THEN 'CLIENTE VIP' WHEN amount >= t1 THEN 'CLIENTE TOP'
                          ELSE 'CLIENTE REGULAR' END AS tier FROM a, t1, t2),
cp AS (SELECT *, CASE source WHEN 'BANK_CRM' THEN 1 WHEN 'ECOMMERCE' THEN 2 WHEN 'STORE_FORM' THEN 3
                             WHEN 'CALL_CENTER' THEN 4 ELSE 99 END AS prio
       FROM contact_points WHERE contact_type = 'EMAIL' AND contact_value IS NOT NULL AND NOT opt_out
         AND COALESCE(is_valid, true)),
em AS (SELECT id, lower(trim(contact_value)) AS email FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY prio,
         updated_at DESC NULLS LAST, contact_value DESC) AS rn FROM cp) WHERE rn = 1)
SELECT tiers.id, tier, em.email FROM tiers JOIN em USING (id)
WHERE tier IN ('CLIENTE VIP', 'CLIENTE TOP') AND tiers.id IN (SELECT id FROM holders)
""")

# Shortest distance from each start; recursion is bounded by the number of assets, so
# cycles stop, and the minimum depth per asset is kept.
LINEAGE_REACH = r"""
WITH RECURSIVE e AS (SELECT DISTINCT source_asset AS s, target_asset AS t FROM lineage_edges
                     WHERE edge_type = 'table' AND source_asset <> target_asset),
n AS (SELECT COUNT(*) AS k FROM (SELECT s FROM e UNION SELECT t FROM e)),
down(asset, depth) AS (SELECT 'raw_retail_feed', 0
  UNION SELECT e.t, down.depth + 1 FROM down JOIN e ON e.s = down.asset WHERE down.depth < 3),
up(asset, depth) AS (SELECT 'd_customer_mart', 0
  UNION SELECT e.s, up.depth + 1 FROM up JOIN e ON e.t = up.asset, n WHERE up.depth < n.k)
SELECT 'raw_retail_feed' AS start_asset, 'downstream' AS direction, asset, CAST(min(depth) AS INT) AS depth
FROM down WHERE asset <> 'raw_retail_feed' GROUP BY asset
UNION ALL
SELECT 'd_customer_mart', 'upstream', asset, CAST(min(depth) AS INT) FROM up WHERE asset <> 'd_customer_mart' GROUP BY asset
"""


IDENTITY_KEY_COVERAGE = r"""
WITH cur AS (SELECT DISTINCT id FROM party_identity WHERE id IS NOT NULL
             AND process_date = (SELECT max(process_date) FROM party_identity)),
r AS (SELECT DISTINCT itc_company_id, id FROM retail_lines)
SELECT itc_company_id, COUNT(r.id) AS ids, COUNT(cur.id) AS matched,
  round(100.0 * COUNT(cur.id) / NULLIF(COUNT(r.id), 0), 2) AS coverage_pct
FROM r LEFT JOIN cur USING (id) GROUP BY itc_company_id
"""
