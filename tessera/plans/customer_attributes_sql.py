"""Reference SQL (DuckDB dialect) for the customer attributes, linked people and source checks."""

from tessera.plans.customer_features_sql import PERSON_DEMOGRAPHICS
from tessera.plans.retail_reports_sql import SALES_LINES

INTENT_FLAGS_BY_WEEK = r"""
WITH w(name, start) AS (VALUES ('1w', DATE '2026-06-24'), ('2w', DATE '2026-06-17'), ('3w', DATE '2026-06-10'),
                               ('1m', DATE '2026-06-01'), ('2m', DATE '2026-05-01')),
a(name, action) AS (VALUES ('view', 'view'), ('cart', 'add_to_cart'), ('purchase', 'purchase')),
e AS (SELECT id, category, lower(trim(action)) AS action, event_ts FROM browse_events
      WHERE id IS NOT NULL AND category IS NOT NULL AND event_ts >= DATE '2026-05-01' AND event_ts < DATE '2026-07-01'),
f AS (SELECT e.id, e.category, a.name || '_' || w.name AS flag,
        CAST(max(CASE WHEN e.action = a.action AND e.event_ts >= w.start THEN 1 ELSE 0 END) AS INT) AS hit
      FROM e, w, a GROUP BY ALL),
t AS (SELECT id, category, max(hit) AS any_intent FROM f GROUP BY ALL)
SELECT * FROM (PIVOT f ON flag USING max(hit) GROUP BY id, category) JOIN t USING (id, category)
"""

FAVORITE_DAY_PART = SALES_LINES + r"""
, n(window_months) AS (VALUES (1), (3), (6), (9), (12)),
l AS (SELECT id, transaction_ticket, transaction_date, COALESCE(amount, 0) AS amount,
        CASE WHEN hour(t) BETWEEN 6 AND 11 THEN 1 WHEN hour(t) BETWEEN 12 AND 17 THEN 2 ELSE 3 END AS part
      FROM (SELECT *, TRY_CAST(transaction_hour AS TIME) AS t FROM sl WHERE id IS NOT NULL) WHERE t IS NOT NULL),
p AS (SELECT id, window_months, part, COUNT(DISTINCT transaction_ticket) AS tickets, SUM(amount) AS amount
      FROM l, n WHERE transaction_date < DATE '2026-07-01'
        AND transaction_date >= DATE '2026-07-01' - to_months(CAST(window_months AS INT)) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id, window_months ORDER BY tickets DESC, amount DESC, part) AS by_tickets,
        row_number() OVER (PARTITION BY id, window_months ORDER BY amount DESC, tickets DESC, part) AS by_amount FROM p)
SELECT t.id, t.window_months, ['mañana', 'tarde', 'noche'][t.part] AS part_by_tickets, t.tickets AS top_tickets,
  ['mañana', 'tarde', 'noche'][a.part] AS part_by_amount, CAST(a.amount AS DECIMAL(18,2)) AS top_amount
FROM r t JOIN r a ON t.id = a.id AND t.window_months = a.window_months AND t.by_tickets = 1 AND a.by_amount = 1
"""

# One row per customer and snapshot month; the job has a column per flag and month.
CHANNEL_SEGMENT_HISTORY_ROWS = SALES_LINES + r"""
, m AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot),
c AS (SELECT DISTINCT id FROM sl WHERE id IS NOT NULL AND month BETWEEN DATE '2024-07-01' AND DATE '2026-06-01'),
y AS (SELECT c.id, m.snapshot, COALESCE(SUM(amount), 0) > 0 AS active,
        COALESCE(bool_or(upper(trim(channel)) = 'ONLINE'), false) AS digital,
        COALESCE(bool_or(upper(trim(channel)) = 'PRESENCIAL'), false) AS store
      FROM c CROSS JOIN m LEFT JOIN sl ON sl.id = c.id AND sl.month <= m.snapshot
        AND sl.month > m.snapshot - INTERVAL 12 MONTH GROUP BY ALL)
SELECT id, strftime(snapshot, '%Y%m') AS month, CAST(active AS INT) AS total,
  CAST(active AND digital AND store AS INT) AS omni, CAST(active AND digital AND NOT store AS INT) AS digi,
  CAST(active AND store AND NOT digital AS INT) AS pres FROM y
"""

PENETRATION_RATES = SALES_LINES + r"""
, l AS (SELECT *, upper(trim(channel)) = 'ONLINE' AS online, product_item_dsct_amount > 0 AS discount,
          id IN (SELECT id FROM card_spend WHERE card_type = 'CREDITO' AND id IS NOT NULL) AS card
        FROM sl WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'),
s AS (SELECT itc_company_id, product_category, 2 AS level, * EXCLUDE (itc_company_id, product_category) FROM l
      UNION ALL SELECT itc_company_id, 'TOTAL', 1, * EXCLUDE (itc_company_id, product_category) FROM l),
g AS (SELECT itc_company_id, product_category, level, COUNT(DISTINCT id) AS customers,
        COUNT(DISTINCT id) FILTER (WHERE online) AS online_customers,
        COUNT(DISTINCT id) FILTER (WHERE discount) AS discount_customers,
        COUNT(DISTINCT id) FILTER (WHERE card) AS card_customers FROM s GROUP BY ALL)
SELECT *, ((20000 * online_customers + customers) // (2 * customers)) / 100.0 AS online_pct,
  ((20000 * discount_customers + customers) // (2 * customers)) / 100.0 AS discount_pct,
  ((20000 * card_customers + customers) // (2 * customers)) / 100.0 AS card_pct FROM g
"""

CARD_PURCHASE_FEATURES = r"""
WITH n(window_months) AS (VALUES (1), (3), (6), (9), (12)),
c AS (SELECT DISTINCT * FROM card_spend WHERE id IS NOT NULL AND currency = 'PEN' AND amount > 0)
SELECT id, mcc, window_months, DATE '2026-07-01' AS snapshot_month, COUNT(*) AS transactions, SUM(amount) AS amount,
  COUNT(*) FILTER (WHERE card_type = 'CREDITO') AS credit_transactions,
  COALESCE(SUM(amount) FILTER (WHERE card_type = 'CREDITO'), 0) AS credit_amount,
  COUNT(*) FILTER (WHERE card_type = 'DEBITO') AS debit_transactions,
  COALESCE(SUM(amount) FILTER (WHERE card_type = 'DEBITO'), 0) AS debit_amount
FROM c, n WHERE txn_ts < DATE '2026-07-01' AND txn_ts >= DATE '2026-07-01' - to_months(CAST(window_months AS INT))
GROUP BY ALL
"""

DIGITAL_ACTIVITY_PROFILE = SALES_LINES + r"""
, s AS (SELECT id, itc_company_id, max(transaction_date) FILTER (WHERE upper(trim(channel)) = 'ONLINE') AS last_online,
          max(transaction_date) FILTER (WHERE upper(trim(channel)) = 'PRESENCIAL') AS last_store
        FROM sl WHERE id IS NOT NULL AND transaction_date < DATE '2026-07-01' GROUP BY ALL),
e AS (SELECT id, itc_company_id, list(DISTINCT upper(trim(device))) AS devices FROM browse_events
      WHERE id IS NOT NULL AND itc_company_id IS NOT NULL AND event_ts >= DATE '2026-06-01' AND event_ts < DATE '2026-07-01'
      GROUP BY ALL)
SELECT id, itc_company_id, DATE '2026-07-01' AS snapshot_month, last_online, last_store,
  DATE '2026-06-30' - last_online AS days_since_online, DATE '2026-06-30' - last_store AS days_since_store,
  CAST(COALESCE(last_online >= DATE '2026-06-01', false) AS INT) AS online_active,
  CAST(COALESCE(last_store >= DATE '2026-06-01', false) AS INT) AS store_active,
  CAST(COALESCE(list_contains(devices, 'APP'), false) AS INT) AS device_app,
  CAST(COALESCE(list_contains(devices, 'WEB'), false) AS INT) AS device_web,
  CAST(COALESCE(list_contains(devices, 'MWEB'), false) AS INT) AS device_mweb
FROM s FULL JOIN e USING (id, itc_company_id)
"""

PARTY_PERSONS = r"""
party AS (SELECT party_id, id FROM party_identity WHERE party_id IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY process_date DESC, load_date DESC NULLS LAST, id DESC) = 1)
"""

LINKED_PAIR_PROFILES = "WITH " + PARTY_PERSONS + ", people AS (" + PERSON_DEMOGRAPHICS + r"""),
who AS (SELECT party_id, party.id, age, gender_std AS gender, district_std AS district FROM party LEFT JOIN people USING (id)),
links AS (SELECT persona_1, persona_2, relation_type, max(list_position(['BAJO', 'MEDIO', 'ALTA'], strength)) AS s,
            max(last_seen) AS last_seen FROM link_pairs WHERE persona_1 <> persona_2 GROUP BY ALL)
SELECT persona_1, persona_2, relation_type, ['BAJO', 'MEDIO', 'ALTA'][s] AS strength, last_seen,
  a.id AS id_1, a.age AS age_1, a.gender AS gender_1, a.district AS district_1,
  b.id AS id_2, b.age AS age_2, b.gender AS gender_2, b.district AS district_2
FROM links LEFT JOIN who a ON a.party_id = persona_1 LEFT JOIN who b ON b.party_id = persona_2
"""

FAMILY_UNITS = SALES_LINES.replace("WITH sl", "WITH RECURSIVE sl") + ", " + PARTY_PERSONS + r""",
f AS (SELECT persona_1 AS a, persona_2 AS b FROM link_pairs WHERE relation_type IN ('CONYUGE', 'PADRE_HIJO', 'HERMANOS')
        AND strength IN ('MEDIO', 'ALTA') AND persona_1 <> persona_2),
e AS (SELECT a, b FROM f UNION SELECT b, a FROM f),
r AS (SELECT a AS party_id, a AS other FROM e UNION SELECT r.party_id, e.b FROM r JOIN e ON r.other = e.a),
u AS (SELECT party_id, min(other) AS unit_id FROM r GROUP BY party_id),
b AS (SELECT unit_id, COUNT(DISTINCT sl.id) AS buyers, SUM(amount) AS amount
      FROM (SELECT DISTINCT unit_id, id FROM u JOIN party USING (party_id)) JOIN sl USING (id)
      WHERE transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY unit_id)
SELECT unit_id, list_sort(list(party_id)) AS members, COUNT(*) AS size, COALESCE(any_value(buyers), 0) AS buyers,
  CAST(COALESCE(any_value(amount), 0) AS DECIMAL(18,2)) AS amount
FROM u LEFT JOIN b USING (unit_id) GROUP BY unit_id
"""

# Checks with the outcome they have before the retail jobs of 2026-06-30.
SOURCE_READINESS = r"""
WITH f AS (SELECT 'SR-001' AS rule_code, COUNT(*) AS rows_evaluated, 0 AS rows_affected FROM retail_lines
             WHERE process_date >= DATE '2026-06-29'
           UNION ALL SELECT 'SR-002', COUNT(*), 0 FROM product_feed WHERE snapshot_date >= DATE '2026-05-30'
           UNION ALL SELECT 'SR-003', COUNT(*), COUNT(*) FILTER (WHERE itc_company_id IS NOT NULL AND party_id IS NOT NULL)
             - (SELECT COUNT(*) FROM (SELECT DISTINCT process_date, itc_company_id, party_id FROM party_identity
                                      WHERE itc_company_id IS NOT NULL AND party_id IS NOT NULL)) FROM party_identity
           UNION ALL SELECT 'SR-004', COUNT(*), COUNT(*) FILTER (WHERE itc_company_id IS NULL OR party_id IS NULL)
             FROM party_identity
           UNION ALL SELECT 'SR-005', COUNT(*), COUNT(*) FILTER (WHERE id IS NULL) FROM retail_lines)
SELECT *, CASE WHEN rule_code <= 'SR-002' AND rows_evaluated = 0 OR rows_affected > 0 THEN 'FAILED' ELSE 'PASSED' END
  AS integrity_status FROM f
"""
