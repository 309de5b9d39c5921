"""Reference SQL (DuckDB dialect) for the retail load and hand-over jobs."""

# Typed retail lines (the load time is left out).
RETAIL_LINES_TYPED = r"""
SELECT * REPLACE (CASE WHEN regexp_full_match(trim(product_item_gross_amount), '-?[0-9]+(\.[0-9]{0,2})?')
    THEN TRY_CAST(trim(product_item_gross_amount) AS DECIMAL(18,2)) END AS product_item_gross_amount),
  CAST(strftime(transaction_date, '%Y%m%d') AS INT) AS transaction_date_number,
  CAST(NULL AS DECIMAL(18,2)) AS product_item_itc_dsct_amount, CAST(NULL AS DECIMAL(18,2)) AS product_item_foh_dsct_amount,
  'RETAIL_FEED' AS record_source
FROM retail_lines
"""

RETAIL_RANGE_EXTRACT = r"""
SELECT * FROM retail_lines WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
"""

SHARED_PERIOD_EXPORT = r"""
WITH l AS (SELECT DISTINCT * FROM retail_lines WHERE transaction_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'),
i AS (SELECT id, arg_min(party_id, (TRY_CAST(party_id AS DECIMAL(38,0)), party_id)) AS k FROM party_identity
      WHERE process_date = (SELECT max(process_date) FROM party_identity) AND party_id IS NOT NULL AND id IS NOT NULL
      GROUP BY id)
SELECT l.transaction_id, l.itc_company_id, l.business_unit, l.channel, l.transaction_ticket,
  CAST(l.transaction_date AS VARCHAR) AS transaction_date, l.transaction_type, l.transaction_hour, l.place_id,
  l.product_item_id, CAST(l.product_item_seq AS VARCHAR) AS product_item_seq,
  CAST(l.product_item_quantity AS VARCHAR) AS product_item_quantity, l.product_item_gross_amount,
  CAST(l.product_item_dsct_amount AS VARCHAR) AS product_item_dsct_amount, l.product_category,
  CAST(l.process_date AS VARCHAR) AS process_date, CAST(l.flag_outlier AS VARCHAR) AS flag_outlier,
  COALESCE(i.k, '0') AS customer_key, '202605' AS period
FROM l LEFT JOIN i USING (id)
"""
