"""SQL definitions of the catalogue jobs: every text against every name."""

_KEY = "trim(regexp_replace(regexp_replace(upper({}), '[^A-ZÑ ]', '', 'g'), ' +', ' ', 'g'))"

COUPON_LABELLING = f"""
WITH coupons AS (
  SELECT DISTINCT coupon_id, month, itc_company_id, {_KEY.format("description")} AS key FROM coupon_campaigns),
catalogue AS (
  SELECT DISTINCT {_KEY.format("name")} AS name_key, name, name_group FROM name_catalogue WHERE kind = 'COUPON'),
near AS (
  SELECT key, name, name_group, levenshtein(replace(key, 'Ñ', '#'), replace(name_key, 'Ñ', '#')) AS distance
  FROM (SELECT DISTINCT key FROM coupons WHERE key <> '') JOIN catalogue
    ON name_key <> '' AND abs(length(key) - length(name_key)) <= 2),
best AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY distance, name, name_group NULLS LAST) AS n
  FROM near WHERE distance <= 2)
SELECT coupon_id, month, itc_company_id, key, name AS label, name_group AS label_group,
       CASE WHEN distance = 0 THEN 'EXACTO' WHEN distance > 0 THEN 'FUZZY' END AS source, distance
FROM coupons LEFT JOIN (SELECT * FROM best WHERE n = 1) USING (key)
"""

PAYROLL_PROSPECTS = """
WITH employers AS (
  SELECT upper(trim(name)) AS employer, list_sort(list(DISTINCT name_group) FILTER (name_group IS NOT NULL)) AS groups,
         count(DISTINCT legal_name) AS legal_entities
  FROM name_catalogue WHERE kind = 'EMPLOYER' AND trim(name) <> '' GROUP BY 1),
movements AS (SELECT DISTINCT movement_id, id, upper(description) AS text, amount, movement_date FROM account_movements)
SELECT id, employer, coalesce(any_value(groups), []) AS lines_of_business, any_value(legal_entities) AS legal_entities,
       count(*) AS movements, count(*) FILTER (amount > 0) AS deposits,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(18, 2) AS deposit_amount, max(movement_date) AS last_date
FROM movements JOIN employers ON contains(text, employer)
WHERE id IS NOT NULL GROUP BY id, employer
"""

COUPON_CAMPAIGN_ALERTS = f"""
WITH coupons AS (
  SELECT DISTINCT coupon_id, month = DATE '2026-06-01' AS now, itc_company_id, campaign_type, sales_amount, cost_amount,
         uses, issued, {_KEY.format("description")} AS key
  FROM coupon_campaigns WHERE month IN (DATE '2026-05-01', DATE '2026-06-01')),
sums AS (
  SELECT key, itc_company_id, campaign_type,
         coalesce(sum(sales_amount) FILTER (now), 0)::DECIMAL(18, 2) AS sales,
         coalesce(sum(sales_amount) FILTER (NOT now), 0)::DECIMAL(18, 2) AS prior_sales,
         coalesce(sum(uses) FILTER (now), 0)::BIGINT AS uses, coalesce(sum(uses) FILTER (NOT now), 0)::BIGINT AS prior_uses,
         coalesce(sum(issued) FILTER (now), 0)::BIGINT AS issued,
         coalesce(sum(issued) FILTER (NOT now), 0)::BIGINT AS prior_issued,
         (coalesce(sum(sales_amount) FILTER (now), 0) - coalesce(sum(cost_amount) FILTER (now), 0))::DECIMAL(18, 2) AS margin,
         100.0::DOUBLE * sum(uses) FILTER (now AND issued IS NOT NULL)
           / nullif(sum(issued) FILTER (now AND uses IS NOT NULL), 0) AS redemption_pct
  FROM coupons WHERE key <> '' GROUP BY ALL)
SELECT *, uses < prior_uses AS fewer_uses, issued > prior_issued AND uses < prior_uses AS issued_up_uses_down,
       margin < 0 AS loss
FROM sums
"""
