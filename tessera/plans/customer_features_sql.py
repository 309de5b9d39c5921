"""Reference SQL (DuckDB dialect) for the customer feature jobs, used to cross-check them."""

from tessera.plans.retail_reports_sql import SALES_LINES

CUSTOMER_RECENCY = SALES_LINES + r"""
SELECT id, itc_company_id, max(transaction_date) AS last_purchase,
  CAST(DATE '2026-06-30' - max(transaction_date) AS INT) AS days_since
FROM sl WHERE id IS NOT NULL AND transaction_date < DATE '2026-07-01' GROUP BY ALL
"""

CHANNEL_SEGMENT = SALES_LINES + r"""
, t AS (SELECT id,
   COUNT(DISTINCT transaction_ticket) FILTER (WHERE upper(trim(channel)) = 'ONLINE') AS digital_tickets,
   COUNT(DISTINCT transaction_ticket) FILTER (WHERE upper(trim(channel)) = 'PRESENCIAL') AS store_tickets
 FROM sl WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY id)
SELECT *, CASE WHEN digital_tickets > 0 AND store_tickets > 0 THEN 'OMNICANAL' WHEN digital_tickets > 0 THEN 'DIGITAL'
               WHEN store_tickets > 0 THEN 'TIENDA' END AS segment FROM t
"""

CONSECUTIVE_MONTH_BUYERS = SALES_LINES + r"""
SELECT id, CAST(COUNT(DISTINCT month) AS INT) AS months_bought, COUNT(DISTINCT month) = 3 AS consecutive_3
FROM sl WHERE id IS NOT NULL AND month BETWEEN DATE '2026-04-01' AND DATE '2026-06-01' GROUP BY id
"""

VALUE_TIER_SEGMENTATION = SALES_LINES + r"""
, a AS (SELECT id, SUM(amount) AS amount FROM sl
        WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY id HAVING SUM(amount) > 0),
t1 AS (SELECT AVG(CAST(amount AS DOUBLE)) FILTER (WHERE amount < 10000) AS t1 FROM a),
t2 AS (SELECT AVG(CAST(amount AS DOUBLE)) FILTER (WHERE amount > t1.t1 AND amount < 10000) AS t2 FROM a, t1)
SELECT DATE '2026-07-01' AS process_date, id, CAST(amount AS DECIMAL(18,2)) AS amount, t1, t2,
  CASE WHEN amount >= t2 THEN 'CLIENTE VIP' WHEN amount >= t1 THEN 'CLIENTE TOP' ELSE 'CLIENTE REGULAR' END AS tier
FROM a, t1, t2
"""

CUSTOMER_SPEND_MIX = SALES_LINES + r"""
, p AS (SELECT product_item_id, arg_max_null(essential_flag, snapshot_date) AS essential_flag FROM product_feed GROUP BY ALL),
x AS (SELECT sl.id, SUM(amount) AS amount,
   COALESCE(SUM(amount) FILTER (WHERE upper(trim(channel)) = 'ONLINE'), 0) AS online_amount,
   COALESCE(SUM(amount) FILTER (WHERE upper(trim(channel)) = 'PRESENCIAL'), 0) AS store_amount,
   COALESCE(SUM(amount) FILTER (WHERE p.essential_flag = 1), 0) AS essential_amount
 FROM sl LEFT JOIN p USING (product_item_id)
 WHERE sl.id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY sl.id)
SELECT id, CAST(amount AS DECIMAL(18,2)) AS amount, CAST(online_amount AS DECIMAL(18,2)) AS online_amount,
  CAST(store_amount AS DECIMAL(18,2)) AS store_amount, CAST(essential_amount AS DECIMAL(18,2)) AS essential_amount,
  round(100.0 * CAST(online_amount AS DOUBLE) / NULLIF(CAST(amount AS DOUBLE), 0), 2) AS online_pct,
  round(100.0 * CAST(essential_amount AS DOUBLE) / NULLIF(CAST(amount AS DOUBLE), 0), 2) AS essential_pct
FROM x
"""

PURCHASE_GAPS = SALES_LINES + r"""
, t AS (SELECT DISTINCT id, transaction_ticket, transaction_date FROM sl WHERE id IS NOT NULL)
SELECT id, transaction_ticket, transaction_date,
  lag(transaction_date) OVER w AS prev_date, lead(transaction_date) OVER w AS next_date,
  CAST(transaction_date - lag(transaction_date) OVER w AS INT) AS days_since_prev
FROM t WINDOW w AS (PARTITION BY id ORDER BY transaction_date, transaction_ticket)
"""

FAVORITE_STORE_AND_DAY = SALES_LINES + r"""
, l AS (SELECT * FROM sl WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'),
s AS (SELECT id, place_id, COUNT(DISTINCT transaction_ticket) AS tickets, SUM(amount) AS amount
      FROM l WHERE place_id IS NOT NULL GROUP BY ALL),
fs AS (SELECT id, place_id, tickets FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY tickets DESC,
       amount DESC NULLS LAST, place_id) AS r FROM s) WHERE r = 1),
d AS (SELECT id, CAST(isodow(transaction_date) AS INT) AS wd, COUNT(DISTINCT transaction_ticket) AS tickets FROM l GROUP BY ALL),
fd AS (SELECT id, wd FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY tickets DESC, wd) AS r FROM d) WHERE r = 1)
SELECT i.id, fs.place_id AS favorite_store, fs.tickets AS store_tickets, fd.wd AS favorite_weekday
FROM (SELECT DISTINCT id FROM l) i LEFT JOIN fs USING (id) LEFT JOIN fd USING (id)
"""

CUSTOMER_FEATURE_SNAPSHOTS = SALES_LINES + r"""
, b AS (SELECT DISTINCT id FROM person_profile WHERE id IS NOT NULL),
c AS (SELECT id, CAST(SUM(amount) AS DECIMAL(18,2)) AS a, COUNT(DISTINCT transaction_ticket) AS t FROM sl
      WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY id),
p AS (SELECT id, CAST(SUM(amount) AS DECIMAL(18,2)) AS a, COUNT(DISTINCT transaction_ticket) AS t FROM sl
      WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' GROUP BY id)
SELECT b.id, c.a AS amount_current, c.t AS tickets_current, p.a AS amount_prior, p.t AS tickets_prior,
  CAST(c.a - p.a AS DECIMAL(18,2)) AS amount_change
FROM b LEFT JOIN c USING (id) LEFT JOIN p USING (id)
"""

PERSON_DEMOGRAPHICS = r"""
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
         doc_number DESC NULLS LAST, email DESC NULLS LAST) AS r FROM person_profile) WHERE r = 1),
a AS (SELECT *, CAST(date_diff('year', birth_date, DATE '2026-06-30')
        - CASE WHEN strftime(birth_date, '%m%d') > '0630' THEN 1 ELSE 0 END AS INT) AS age FROM p),
b AS (SELECT *, CASE WHEN email IS NOT NULL AND trim(email) <> '' THEN 1 ELSE 0 END AS has_email,
        CASE WHEN phone IS NOT NULL AND trim(phone) <> '' THEN 1 ELSE 0 END AS has_phone FROM a)
SELECT id, doc_type, age,
  CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35' WHEN age BETWEEN 36 AND 45 THEN '36-45'
       WHEN age BETWEEN 46 AND 55 THEN '46-55' WHEN age BETWEEN 56 AND 65 THEN '56-65' WHEN age BETWEEN 66 AND 80 THEN '66-80'
       ELSE 'NO DEFINIDO' END AS age_band,
  CASE WHEN upper(trim(gender)) IN ('F', 'M') THEN upper(trim(gender)) ELSE 'NO DEFINIDO' END AS gender_std,
  CASE WHEN district IS NULL OR upper(trim(district)) IN ('', '-') THEN 'NO DEFINIDO' ELSE upper(trim(district)) END AS district_std,
  CAST(has_email AS INT) AS has_email, CAST(has_phone AS INT) AS has_phone, CAST(has_email + has_phone AS INT) AS contact_flags,
  CAST(CASE WHEN has_email + has_phone > 0 THEN 1 ELSE 0 END AS INT) AS any_contact
FROM b
"""

BROWSE_INTENT_FLAGS = r"""
WITH e AS (SELECT DISTINCT id, category, lower(trim(action)) AS a, event_ts FROM browse_events
           WHERE id IS NOT NULL AND category IS NOT NULL
             AND event_ts >= TIMESTAMP '2026-07-01' - INTERVAL 30 DAY AND event_ts < TIMESTAMP '2026-07-01')
SELECT id, category,
  CAST(max(CASE WHEN a = 'view' AND event_ts >= TIMESTAMP '2026-06-24' THEN 1 ELSE 0 END) AS INT) AS view_7d,
  CAST(max(CASE WHEN a = 'add_to_cart' AND event_ts >= TIMESTAMP '2026-06-24' THEN 1 ELSE 0 END) AS INT) AS cart_7d,
  CAST(max(CASE WHEN a = 'purchase' AND event_ts >= TIMESTAMP '2026-06-24' THEN 1 ELSE 0 END) AS INT) AS purchase_7d,
  CAST(max(CASE WHEN a = 'view' THEN 1 ELSE 0 END) AS INT) AS view_30d,
  CAST(max(CASE WHEN a = 'add_to_cart' THEN 1 ELSE 0 END) AS INT) AS cart_30d,
  CAST(max(CASE WHEN a = 'purchase' THEN 1 ELSE 0 END) AS INT) AS purchase_30d,
  CAST(greatest(max(CASE WHEN a = 'view' THEN 1 ELSE 0 END), max(CASE WHEN a = 'add_to_cart' THEN 1 ELSE 0 END),
                max(CASE WHEN a = 'purchase' THEN 1 ELSE 0 END)) AS INT) AS any_intent
FROM e GROUP BY id, category
"""

SHARE_OF_WALLET = SALES_LINES + r"""
, i AS (SELECT id, month, SUM(amount) AS internal FROM sl WHERE id IS NOT NULL GROUP BY ALL),
x AS (SELECT id, CAST(date_trunc('month', txn_ts) AS DATE) AS month, SUM(amount) AS external
      FROM (SELECT DISTINCT * FROM card_spend) WHERE id IS NOT NULL AND currency = 'PEN' AND amount > 0
        AND mcc IN ('5912', '5311', '5200') GROUP BY ALL)
SELECT id, month, CAST(internal AS DECIMAL(18,2)) AS internal, CAST(external AS DECIMAL(18,2)) AS external,
  CAST(internal AS DOUBLE) / NULLIF(CAST(internal + external AS DOUBLE), 0) AS share
FROM i JOIN x USING (id, month)
"""

VALUE_TIERS_BY_MONTH = SALES_LINES + r"""
, s AS (SELECT CAST(DATE '2026-01-01' + INTERVAL (i) MONTH AS DATE) AS process_date FROM range(7) t(i)),
a AS (SELECT s.process_date, sl.id, SUM(sl.amount) AS amount FROM s JOIN sl
        ON sl.transaction_date >= s.process_date - INTERVAL 12 MONTH AND sl.transaction_date < s.process_date
      WHERE sl.id IS NOT NULL GROUP BY ALL HAVING SUM(sl.amount) > 0),
t1 AS (SELECT process_date, AVG(CAST(amount AS DOUBLE)) FILTER (WHERE amount < 10000) AS t1 FROM a GROUP BY ALL),
t2 AS (SELECT a.process_date, AVG(CAST(amount AS DOUBLE)) FILTER (WHERE amount > t1.t1 AND amount < 10000) AS t2
       FROM a JOIN t1 USING (process_date) GROUP BY ALL)
SELECT process_date, id, CAST(amount AS DECIMAL(18,2)) AS amount, t1, t2,
  CASE WHEN amount >= t2 THEN 'CLIENTE VIP' WHEN amount >= t1 THEN 'CLIENTE TOP' ELSE 'CLIENTE REGULAR' END AS tier
FROM a JOIN t1 USING (process_date) JOIN t2 USING (process_date)
"""

MONTHLY_RETAIL_FEATURES = SALES_LINES + r"""
, l AS (SELECT * FROM sl WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'),
c AS (SELECT DISTINCT id FROM l),
g AS (SELECT c.id, co.itc_company_id, w.n FROM c, (VALUES ('031'), ('047'), ('062')) co(itc_company_id),
      (VALUES (1), (3), (6), (9), (12)) w(n)),
f AS (SELECT g.id, g.itc_company_id, g.n,
   COALESCE(SUM(l.amount), 0) AS amount, min(l.amount) AS min_line, max(l.amount) AS max_line,
   COUNT(DISTINCT l.transaction_ticket) AS tickets, COUNT(DISTINCT l.transaction_date) AS days
 FROM g LEFT JOIN l ON l.id = g.id AND l.itc_company_id = g.itc_company_id
   AND l.transaction_date >= DATE '2026-07-01' - INTERVAL (g.n) MONTH
 GROUP BY ALL)
SELECT id, itc_company_id, CAST(n AS INT) AS window_months, DATE '2026-07-01' AS snapshot_month,
  CAST(amount AS DECIMAL(18,2)) AS amount, CAST(min_line AS DECIMAL(18,2)) AS min_line, CAST(max_line AS DECIMAL(18,2)) AS max_line,
  tickets, days, CASE WHEN tickets > 0 THEN CAST(CAST(amount AS DECIMAL(18,2)) AS DOUBLE) / tickets END AS avg_ticket,
  CASE WHEN tickets > 0 THEN CAST(CAST(amount AS DECIMAL(18,2)) AS DOUBLE) / n END AS monthly_mean,
  CAST(CASE WHEN tickets > 0 THEN 1 ELSE 0 END AS INT) AS bought
FROM f
"""

ATTRIBUTE_PIVOT = r"""
WITH a AS (SELECT * FROM customer_attributes WHERE is_active AND run_date = (SELECT max(run_date) FROM customer_attributes)),
p AS (SELECT id, max(run_date) AS run_date,
  max(attribute_value) FILTER (WHERE attribute_name = 'propensity_score') AS ps,
  max(attribute_value) FILTER (WHERE attribute_name = 'churn_score') AS cs,
  max(attribute_value) FILTER (WHERE attribute_name = 'income_band') AS income_band,
  max(attribute_value) FILTER (WHERE attribute_name = 'preferred_store') AS preferred_store,
  max(attribute_value) FILTER (WHERE attribute_name = 'segment_rfm') AS segment_rfm,
  max(attribute_value) FILTER (WHERE attribute_name = 'next_best_offer') AS next_best_offer,
  max(attribute_value) FILTER (WHERE attribute_name = 'model_version') AS model_version
 FROM a GROUP BY id)
SELECT id, run_date,
  CASE WHEN regexp_full_match(trim(ps), '-?[0-9]+\.[0-9]+') THEN CAST(trim(ps) AS DOUBLE) END AS propensity_score,
  CASE WHEN regexp_full_match(trim(cs), '-?[0-9]+\.[0-9]+') THEN CAST(trim(cs) AS DOUBLE) END AS churn_score,
  NULLIF(income_band, '') AS income_band, NULLIF(preferred_store, '') AS preferred_store, NULLIF(segment_rfm, '') AS segment_rfm,
  NULLIF(next_best_offer, '') AS next_best_offer, NULLIF(model_version, '') AS model_version
FROM p
"""

BIRTH_COHORT_BANDS = r"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
          doc_number DESC NULLS LAST, email DESC NULLS LAST) AS r FROM person_profile) WHERE r = 1),
b AS (SELECT CASE WHEN birth_date > DATE '1900-01-01' THEN birth_date END AS bd FROM p),
a AS (SELECT year(bd) AS y, date_diff('year', bd, DATE '2026-06-30')
        - CASE WHEN strftime(bd, '%m%d') > '0630' THEN 1 ELSE 0 END AS age FROM b),
c AS (SELECT CASE WHEN y BETWEEN 1946 AND 1964 THEN 'BABY BOOMERS' WHEN y BETWEEN 1965 AND 1980 THEN 'GENERACION X'
        WHEN y BETWEEN 1981 AND 1996 THEN 'MILLENNIALS' WHEN y BETWEEN 1997 AND 2012 THEN 'GENERACION Z'
        ELSE 'NO DEFINIDO' END AS cohort,
      CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35' WHEN age BETWEEN 36 AND 45 THEN '36-45'
        WHEN age BETWEEN 46 AND 55 THEN '46-55' WHEN age BETWEEN 56 AND 65 THEN '56-65' WHEN age BETWEEN 66 AND 80 THEN '66-80'
        ELSE 'NO DEFINIDO' END AS age_band FROM a),
g AS (SELECT cohort, age_band, COUNT(*) AS people FROM c GROUP BY ALL)
SELECT cohort, age_band, people, people * 1.0 / SUM(people) OVER () AS share FROM g
"""
