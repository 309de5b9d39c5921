"""Reference SQL (DuckDB dialect) for the retail reports, used to cross-check the Spark jobs.

Each constant computes the same result as the job of the same name, over views
named after the tables. ``SALES_LINES`` is the shared definition of sale lines.
"""

# Distinct sale lines with parsed amount and month.
SALES_LINES = r"""
WITH sl AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(product_item_gross_amount), '-?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(trim(product_item_gross_amount) AS DECIMAL(18,2)) END AS amount,
    CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM retail_lines WHERE transaction_type IN ('VENTA', 'VENTAS'))
)
"""

MONTHLY_COMPANY_SALES = SALES_LINES + r"""
SELECT itc_company_id, month, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
  COUNT(DISTINCT transaction_ticket) AS tickets, COUNT(DISTINCT id) AS customers,
  CAST(SUM(amount) AS DOUBLE) / COUNT(DISTINCT transaction_ticket) AS avg_ticket,
  CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(DISTINCT id), 0) AS spend_per_customer,
  CAST(COALESCE(SUM(CASE WHEN upper(trim(channel)) = 'ONLINE' THEN amount END), 0) AS DECIMAL(18,2)) AS online_amount,
  CAST(COALESCE(SUM(CASE WHEN upper(trim(channel)) = 'PRESENCIAL' THEN amount END), 0) AS DECIMAL(18,2)) AS store_amount,
  round(100.0 * CAST(COALESCE(SUM(CASE WHEN upper(trim(channel)) = 'ONLINE' THEN amount END), 0) AS DOUBLE)
        / NULLIF(CAST(SUM(amount) AS DOUBLE), 0), 2) AS online_pct
FROM sl GROUP BY itc_company_id, month
"""

NET_TICKETS = r"""
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(trim(product_item_gross_amount), '-?[0-9]+(\.[0-9]*)?')
                 THEN TRY_CAST(trim(product_item_gross_amount) AS DECIMAL(18,2)) END AS g
  FROM (SELECT DISTINCT * FROM retail_lines WHERE transaction_type NOT IN ('DEVOLUCION', 'ANULACION'))
)
SELECT transaction_ticket, max(id) AS id, max(itc_company_id) AS itc_company_id,
  max(transaction_date) AS transaction_date, COUNT(*) AS lines,
  CAST(SUM(product_item_quantity) AS DECIMAL(22,3)) AS quantity,
  CAST(SUM(g) AS DECIMAL(18,2)) AS gross,
  CAST(COALESCE(SUM(product_item_dsct_amount), 0) AS DECIMAL(18,2)) AS discount,
  CAST(SUM(g) - COALESCE(SUM(product_item_dsct_amount), 0) AS DECIMAL(18,2)) AS net,
  COUNT(*) FILTER (WHERE g IS NULL) AS bad_amounts
FROM l GROUP BY transaction_ticket
"""

SALES_PERIOD_COMPARE = SALES_LINES + r"""
, g AS (
  SELECT itc_company_id, product_category,
    CAST(COALESCE(SUM(amount) FILTER (WHERE month = DATE '2026-06-01'), 0) AS DECIMAL(18,2)) AS current,
    CAST(COALESCE(SUM(amount) FILTER (WHERE month = DATE '2026-05-01'), 0) AS DECIMAL(18,2)) AS prev_month,
    CAST(COALESCE(SUM(amount) FILTER (WHERE month = DATE '2025-06-01'), 0) AS DECIMAL(18,2)) AS prev_year
  FROM sl WHERE month IN (DATE '2026-06-01', DATE '2026-05-01', DATE '2025-06-01')
  GROUP BY itc_company_id, product_category
)
SELECT *, CAST(current - prev_month AS DECIMAL(18,2)) AS diff_mom, CAST(current - prev_year AS DECIMAL(18,2)) AS diff_yoy,
  round(100.0 * CAST(current - prev_month AS DOUBLE) / NULLIF(CAST(prev_month AS DOUBLE), 0), 2) AS pct_mom,
  round(100.0 * CAST(current - prev_year AS DOUBLE) / NULLIF(CAST(prev_year AS DOUBLE), 0), 2) AS pct_yoy
FROM g
"""

TRAILING_TOTALS = SALES_LINES + r"""
, a AS (SELECT CAST(date_trunc('month', max(transaction_date)) AS DATE) AS m FROM sl)
SELECT itc_company_id, a.m AS anchor_month,
  CAST(COALESCE(SUM(amount) FILTER (WHERE month BETWEEN a.m - INTERVAL 2 MONTH AND a.m), 0) AS DECIMAL(18,2)) AS last_3m,
  CAST(COALESCE(SUM(amount) FILTER (WHERE month BETWEEN a.m - INTERVAL 11 MONTH AND a.m), 0) AS DECIMAL(18,2)) AS last_12m,
  CAST(COALESCE(SUM(amount) FILTER (WHERE month BETWEEN date_trunc('year', a.m) AND a.m), 0) AS DECIMAL(18,2)) AS ytd,
  COUNT(DISTINCT id) FILTER (WHERE month BETWEEN a.m - INTERVAL 11 MONTH AND a.m) AS customers_12m
FROM sl, a GROUP BY itc_company_id, a.m
"""

YTD_COMPARE = SALES_LINES + r"""
, g AS (
  SELECT itc_company_id, product_category,
    CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'), 0) AS DECIMAL(18,2)) AS current,
    CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'), 0) AS DECIMAL(18,2)) AS prior
  FROM sl WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
             OR transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY itc_company_id, product_category
)
SELECT *, CAST(current - prior AS DECIMAL(18,2)) AS diff,
  round(100.0 * CAST(current - prior AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0), 2) AS pct
FROM g
"""

SALES_TREND_SUMMARY = SALES_LINES + r"""
, m AS (SELECT itc_company_id, month, SUM(amount) AS amount FROM sl GROUP BY ALL)
SELECT itc_company_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total, min(month) AS first_month, max(month) AS last_month,
  CAST(arg_max_null(amount, month) - arg_min_null(amount, month) AS DECIMAL(18,2)) AS change,
  arg_max(month, (amount, -epoch(month))) AS best_month,
  arg_min(month, (amount, epoch(month))) AS worst_month,
  CASE WHEN arg_max_null(amount, month) - arg_min_null(amount, month) > 0 THEN 'up'
       WHEN arg_max_null(amount, month) - arg_min_null(amount, month) < 0 THEN 'down' ELSE 'flat' END AS direction
FROM m GROUP BY itc_company_id
"""

STORE_RANK_WITHIN_COMPANY = SALES_LINES + r"""
, s AS (SELECT itc_company_id, place_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM sl
        WHERE place_id IS NOT NULL AND transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY ALL)
SELECT *, CAST(rank() OVER w AS INT) AS rnk, CAST(dense_rank() OVER w AS INT) AS dense_rnk,
  CAST(row_number() OVER (PARTITION BY itc_company_id ORDER BY amount DESC NULLS LAST, place_id) AS INT) AS row_num
FROM s WINDOW w AS (PARTITION BY itc_company_id ORDER BY amount DESC NULLS LAST)
"""

TOP_STORES = SALES_LINES + r"""
, s AS (SELECT itc_company_id, place_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
               COUNT(DISTINCT transaction_ticket) AS tickets FROM sl
        WHERE place_id IS NOT NULL AND transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, tickets DESC, itc_company_id, place_id) AS INT) AS position,
  itc_company_id, place_id, amount, tickets
FROM s ORDER BY position LIMIT 10
"""

RUNNING_MONTHLY_SALES = SALES_LINES + r"""
, m AS (SELECT itc_company_id, month, SUM(amount) AS amount FROM sl GROUP BY ALL)
SELECT itc_company_id, month, CAST(amount AS DECIMAL(18,2)) AS amount,
  CAST(SUM(amount) OVER (PARTITION BY itc_company_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total,
  AVG(CAST(amount AS DOUBLE)) OVER (PARTITION BY itc_company_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM m
"""

SALES_ROLLUP_REPORT = SALES_LINES + r"""
SELECT CASE WHEN GROUPING(itc_company_id) = 1 THEN 'TOTAL' ELSE itc_company_id END AS itc_company_id,
  CASE WHEN GROUPING(product_category) = 1 THEN 'TOTAL' ELSE product_category END AS product_category,
  CAST(2 - GROUPING(itc_company_id) - GROUPING(product_category) AS INT) AS level,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(DISTINCT transaction_ticket) AS tickets, COUNT(DISTINCT id) AS customers
FROM sl WHERE year(transaction_date) = 2025
GROUP BY ROLLUP (itc_company_id, product_category)
"""

COMPANY_OVERLAP_REPORT = SALES_LINES + r"""
, c AS (SELECT id, string_agg(DISTINCT itc_company_id, '+' ORDER BY itc_company_id) AS combo,
               COUNT(DISTINCT itc_company_id) AS n
        FROM sl WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY id),
t AS (SELECT COUNT(*) AS total FROM c)
SELECT 'combination' AS kind, combo AS group_label, COUNT(*) AS customers, COUNT(*) / max(t.total) AS share FROM c, t GROUP BY combo
UNION ALL
SELECT 'count', CASE WHEN n >= 3 THEN '3+' ELSE CAST(n AS VARCHAR) END, COUNT(*), COUNT(*) / max(t.total) FROM c, t GROUP BY 2
"""

CATEGORY_SHARE_WITH_TAIL = SALES_LINES + r"""
, a AS (SELECT itc_company_id, COALESCE(product_category, 'SIN CATEGORIA') AS category, SUM(amount) AS amount
        FROM sl WHERE year(transaction_date) = 2026 GROUP BY ALL),
b AS (SELECT itc_company_id, CASE WHEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY itc_company_id) AS DOUBLE) < 0.01
                                  THEN 'OTROS' ELSE category END AS category, amount FROM a),
c AS (SELECT itc_company_id, category, SUM(amount) AS amount FROM b GROUP BY ALL)
SELECT itc_company_id, category, CAST(amount AS DECIMAL(18,2)) AS amount,
  CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY itc_company_id) AS DOUBLE) AS share,
  CAST(row_number() OVER (PARTITION BY itc_company_id ORDER BY amount DESC NULLS LAST, category) AS INT) AS rank
FROM c
"""

DASHBOARD_KPIS = SALES_LINES + r"""
SELECT COUNT(DISTINCT id) AS customers, COUNT(DISTINCT transaction_ticket) AS tickets,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
  COUNT(DISTINCT id) FILTER (WHERE upper(trim(channel)) = 'ONLINE') AS online_customers,
  round(100.0 * COUNT(DISTINCT id) FILTER (WHERE upper(trim(channel)) = 'ONLINE') / NULLIF(COUNT(DISTINCT id), 0), 2) AS online_pct,
  COUNT(DISTINCT id) FILTER (WHERE product_item_dsct_amount > 0) AS discount_customers,
  round(100.0 * COUNT(DISTINCT id) FILTER (WHERE product_item_dsct_amount > 0) / NULLIF(COUNT(DISTINCT id), 0), 2) AS discount_pct
FROM sl WHERE id IS NOT NULL AND year(transaction_date) = 2025 AND itc_company_id IN ('031', '047')
"""

ADAPTIVE_YOY = SALES_LINES + r"""
, m AS (SELECT itc_company_id, month, SUM(amount) AS amount FROM sl GROUP BY ALL),
a AS (SELECT max(month) AS a FROM m),
h AS (SELECT itc_company_id, CAST(date_diff('month', min(month), max(a.a)) + 1 AS INT) AS months_history FROM m, a GROUP BY ALL),
n AS (SELECT *, CAST(least(12, months_history - 12) AS INT) AS n_months FROM h),
s AS (SELECT n.itc_company_id, n.months_history, n.n_months,
   COALESCE(SUM(m.amount) FILTER (WHERE date_diff('month', m.month, a.a) BETWEEN 0 AND n.n_months - 1), 0) AS recent,
   COALESCE(SUM(m.amount) FILTER (WHERE date_diff('month', m.month, a.a) BETWEEN 12 AND n.n_months + 11), 0) AS prior
 FROM n JOIN m USING (itc_company_id), a GROUP BY ALL)
SELECT itc_company_id, months_history, n_months,
  CASE WHEN n_months > 0 THEN CAST(recent AS DECIMAL(18,2)) END AS recent,
  CASE WHEN n_months > 0 THEN CAST(prior AS DECIMAL(18,2)) END AS prior,
  CASE WHEN n_months > 0 THEN round(100.0 * CAST(recent - prior AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0), 2) END AS pct
FROM s
"""

MULTI_COMPANY_CUSTOMERS = SALES_LINES + r"""
SELECT id, list_sort(list(DISTINCT itc_company_id)) AS companies,
  array_to_string(list_sort(list(DISTINCT itc_company_id)), '+') AS company_list,
  CAST(COUNT(DISTINCT itc_company_id) AS INT) AS n_companies
FROM sl WHERE id IS NOT NULL GROUP BY id
"""

CATEGORY_HIERARCHY_REPORT = SALES_LINES + r"""
, p AS (SELECT product_item_id, arg_max_null(jq1_value, snapshot_date) AS jq1_value,
          arg_max_null(jq2_value, snapshot_date) AS jq2_value, arg_max_null(jq3_value, snapshot_date) AS jq3_value
        FROM (SELECT DISTINCT product_item_id, snapshot_date, jq1_value, jq2_value, jq3_value FROM product_feed) GROUP BY ALL),
j AS (SELECT sl.id, sl.amount, p.* FROM sl JOIN p USING (product_item_id)
      WHERE sl.id IS NOT NULL AND year(transaction_date) = 2026),
u AS (SELECT 'jq1_value' AS level, jq1_value AS label, id, amount FROM j UNION ALL
      SELECT 'jq2_value', jq2_value, id, amount FROM j UNION ALL SELECT 'jq3_value', jq3_value, id, amount FROM j)
SELECT level, label, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(DISTINCT id) AS buyers,
  CAST(CAST(SUM(amount) AS DECIMAL(18,2)) AS DOUBLE) / COUNT(DISTINCT id) AS spend_per_buyer
FROM u WHERE label IS NOT NULL GROUP BY ALL
"""

PURCHASE_HISTORY_SERIES = SALES_LINES + r"""
, m AS (SELECT * FROM range(13) t(i)),
b AS (SELECT DISTINCT id, month, upper(trim(channel)) = 'ONLINE' AS online FROM sl
      WHERE id IS NOT NULL AND month BETWEEN DATE '2025-06-01' AND DATE '2026-06-01')
SELECT CAST(i + 1 AS INT) AS ord, CAST(DATE '2025-06-01' + INTERVAL (i) MONTH AS DATE) AS month, s.series,
  CAST(COUNT(DISTINCT b.id) FILTER (WHERE s.series = 'bought' OR b.online) AS BIGINT) AS value
FROM m CROSS JOIN (VALUES ('bought'), ('online')) s(series)
LEFT JOIN b ON b.month = CAST(DATE '2025-06-01' + INTERVAL (i) MONTH AS DATE)
GROUP BY ALL
"""

NESTED_CATEGORY_SPEND_TOTALS = SALES_LINES + r"""
SELECT id, COALESCE(product_category, 'SIN CATEGORIA') AS category, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
  COUNT(DISTINCT transaction_ticket) AS tickets
FROM sl WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY ALL
"""

TOP_CATEGORIES_PER_CUSTOMER = SALES_LINES + r"""
, c AS (SELECT id, product_category AS category, CAST(COUNT(DISTINCT transaction_ticket) AS DECIMAL(18,2)) AS frequency,
          CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM sl
        WHERE id IS NOT NULL AND product_category IS NOT NULL
          AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY ALL),
u AS (SELECT id, 'frequency' AS measure, category, frequency AS value FROM c UNION ALL
      SELECT id, 'amount', category, amount FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id, measure ORDER BY value DESC NULLS LAST, category) AS INT) AS position FROM u)
SELECT id, measure, position, category, value FROM r WHERE position <= 3
"""

PROFILE_CATEGORIES = r"""
WITH u AS (SELECT 'channel' AS column_name, channel AS value FROM retail_lines UNION ALL
           SELECT 'transaction_type', transaction_type FROM retail_lines UNION ALL
           SELECT 'product_category', product_category FROM retail_lines UNION ALL
           SELECT 'itc_company_id', itc_company_id FROM retail_lines),
t AS (SELECT COUNT(*) AS n FROM retail_lines)
SELECT column_name, value, COUNT(*) AS frequency, round(100.0 * COUNT(*) / max(t.n), 2) AS pct, value IS NULL AS is_null,
  COALESCE(value <> trim(value), false) AS has_edge_space, COALESCE(value <> upper(value), false) AS not_upper
FROM u, t GROUP BY column_name, value
"""

DASHBOARD_AGE_DISTRIBUTION = SALES_LINES + r"""
, p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
          doc_number DESC NULLS LAST, email DESC NULLS LAST) AS r FROM person_profile) WHERE r = 1),
a AS (SELECT id, date_diff('year', birth_date, DATE '2026-06-30')
        - CASE WHEN strftime(birth_date, '%m%d') > '0630' THEN 1 ELSE 0 END AS age FROM p),
b AS (SELECT DISTINCT id FROM sl WHERE id IS NOT NULL AND year(transaction_date) = 2025),
g AS (SELECT CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55' WHEN age BETWEEN 56 AND 65 THEN '56-65'
        WHEN age BETWEEN 66 AND 80 THEN '66-80' ELSE 'NO DEFINIDO' END AS age_band FROM b LEFT JOIN a USING (id)),
c AS (SELECT age_band, COUNT(*) AS customers FROM g GROUP BY ALL),
s AS (SELECT CASE WHEN customers * 1.0 / SUM(customers) OVER () < 0.01 THEN 'OTROS' ELSE age_band END AS age_band, customers FROM c),
m AS (SELECT age_band, SUM(customers) AS customers FROM s GROUP BY ALL)
SELECT age_band, CAST(customers AS BIGINT) AS customers, customers * 1.0 / SUM(customers) OVER () AS share FROM m
"""

DASHBOARD_CATEGORY_SPEND = SALES_LINES + r"""
, e AS (SELECT id, COALESCE(product_category, 'SIN CATEGORIA') AS category, SUM(amount) AS amount FROM sl
        WHERE id IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY ALL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
          doc_number DESC NULLS LAST, email DESC NULLS LAST) AS r FROM person_profile) WHERE r = 1),
a AS (SELECT id, date_diff('year', birth_date, DATE '2026-06-30')
        - CASE WHEN strftime(birth_date, '%m%d') > '0630' THEN 1 ELSE 0 END AS age FROM p),
b AS (SELECT id, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55' WHEN age BETWEEN 56 AND 65 THEN '56-65'
        WHEN age BETWEEN 66 AND 80 THEN '66-80' ELSE 'NO DEFINIDO' END AS age_band FROM a)
SELECT category, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount, COUNT(DISTINCT e.id) AS buyers,
  CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(DISTINCT e.id) AS spend_per_buyer
FROM e LEFT JOIN b USING (id) WHERE COALESCE(b.age_band, 'NO DEFINIDO') IN ('26-35', '36-45') GROUP BY category
"""

CATEGORY_ACQUISITION = SALES_LINES + r"""
, m AS (SELECT id, product_category AS category, month, COALESCE(SUM(amount), 0) AS amount
        FROM sl WHERE id IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL),
p AS (SELECT m.*, (SELECT max(l.month) FROM m l WHERE l.id = m.id AND l.category = m.category AND l.month < m.month) AS before
      FROM m WHERE month BETWEEN DATE '2025-07-01' AND DATE '2026-06-01')
SELECT month, category,
  CASE WHEN before IS NULL THEN 'NUEVO'
       WHEN before >= month - INTERVAL 12 MONTH AND before < month - INTERVAL 3 MONTH THEN 'REENGANCHE'
       ELSE 'OTRO' END AS segment, COUNT(*) AS customers, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM p GROUP BY ALL
"""
