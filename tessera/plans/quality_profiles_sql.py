"""Reference SQL (DuckDB dialect) for the profiling jobs."""

PROFILE_VOLUME = r"""
SELECT itc_company_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS rows,
  COUNT(DISTINCT id) AS customers, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids
FROM retail_lines GROUP BY ALL
"""

# Columns of the raw retail lines, in table order.
RETAIL_COLUMNS = ["transaction_id", "id", "itc_company_id", "business_unit", "channel", "transaction_ticket",
                  "transaction_date", "transaction_type", "transaction_hour", "place_id", "product_item_id",
                  "product_item_seq", "product_item_quantity", "product_item_gross_amount", "product_item_dsct_amount",
                  "product_category", "process_date", "flag_outlier"]

PROFILE_COLUMNS = "WITH u AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM retail_lines" for c in RETAIL_COLUMNS) + r"""),
t AS (SELECT COUNT(*) AS n FROM retail_lines)
SELECT column_name, max(t.n) AS rows, COUNT(*) FILTER (WHERE v IS NULL) AS null_count,
  CASE WHEN max(t.n) = 0 THEN 0.0 ELSE round(100.0 * COUNT(*) FILTER (WHERE v IS NULL) / max(t.n), 2) END AS null_pct,
  COUNT(DISTINCT v) AS distinct_count
FROM u, t GROUP BY column_name
"""

# Violations of the active retail rules as the rules table holds them today: customer id
# present, quantity within [0.001, 1000], product known to the feed, one row per line id.
DQ_RULE_VIOLATIONS = r"""
WITH p AS (SELECT DISTINCT product_item_id FROM product_feed WHERE product_item_id IS NOT NULL),
d AS (SELECT transaction_id FROM retail_lines GROUP BY ALL HAVING COUNT(*) > 1)
SELECT 'DQ-RTL-001' AS dq_config_id, transaction_id, COUNT(*) AS occurrences FROM retail_lines WHERE id IS NULL GROUP BY ALL
UNION ALL
SELECT 'DQ-RTL-002', transaction_id, COUNT(*) FROM retail_lines
WHERE product_item_quantity IS NULL OR product_item_quantity < 0.001 OR product_item_quantity > 1000 GROUP BY ALL
UNION ALL
SELECT 'DQ-RTL-003', transaction_id, COUNT(*) FROM retail_lines r
WHERE product_item_id IS NOT NULL AND product_item_id NOT IN (SELECT product_item_id FROM p) GROUP BY ALL
UNION ALL
SELECT 'DQ-RTL-004', transaction_id, COUNT(*) FROM retail_lines WHERE transaction_id IN (SELECT transaction_id FROM d)
GROUP BY ALL
"""

# Scores of the active retail rules as the rules table holds them today (run ids left out).
RETAIL_QUALITY_SCORES = r"""
WITH t AS (SELECT COUNT(*) AS n FROM retail_lines),
p AS (SELECT DISTINCT product_item_id FROM product_feed WHERE product_item_id IS NOT NULL),
inv AS (
  SELECT 'DQ-RTL-001' AS dq_config_id, COUNT(*) FILTER (WHERE id IS NULL) AS k FROM retail_lines
  UNION ALL SELECT 'DQ-RTL-002', COUNT(*) FILTER (WHERE product_item_quantity IS NULL OR product_item_quantity < 0.001
      OR product_item_quantity > 1000) FROM retail_lines
  UNION ALL SELECT 'DQ-RTL-003', COUNT(*) FILTER (WHERE product_item_id IS NOT NULL
      AND product_item_id NOT IN (SELECT product_item_id FROM p)) FROM retail_lines
  UNION ALL SELECT 'DQ-RTL-004', (SELECT COUNT(*) FROM (SELECT transaction_id FROM retail_lines GROUP BY ALL HAVING COUNT(*) > 1))),
thr(dq_config_id, th) AS (VALUES ('DQ-RTL-001', 95.0), ('DQ-RTL-002', 99.5), ('DQ-RTL-003', 99.0), ('DQ-RTL-004', 100.0)),
s AS (SELECT inv.dq_config_id, t.n, inv.k, CASE WHEN t.n = 0 THEN 100.0 ELSE round(100.0 * (t.n - inv.k) / t.n, 2) END AS pct, th
      FROM inv, t, thr WHERE inv.dq_config_id = thr.dq_config_id)
SELECT dq_config_id, DATE '2026-06-30' AS process_date, n AS total_records, n - k AS valid_records, k AS invalid_records,
  pct AS pct_compliance, CASE WHEN pct >= th THEN 'pass' WHEN pct >= th - 5 THEN 'warn' ELSE 'fail' END AS dq_status
FROM s
"""
