"""Reference SQL (DuckDB dialect) for the product master jobs."""

PRODUCT_CHANGE_DETECTION = r"""
WITH f AS (SELECT DISTINCT product_item_id, snapshot_date, itc_company_id, product_item_sku, brand_name, jq1_value,
             jq2_value, jq3_value, jq4_value, list_price, essential_flag FROM product_feed),
h AS (SELECT *, lag(to_json(struct_pack(itc_company_id, product_item_sku, brand_name, jq1_value, jq2_value, jq3_value,
             jq4_value, list_price, essential_flag))) OVER (PARTITION BY product_item_id ORDER BY snapshot_date) AS prev,
             to_json(struct_pack(itc_company_id, product_item_sku, brand_name, jq1_value, jq2_value, jq3_value,
             jq4_value, list_price, essential_flag)) AS cur
      FROM f WHERE snapshot_date < DATE '2026-05-31'),
v AS (SELECT * FROM h WHERE prev IS NULL OR prev <> cur),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_item_id ORDER BY snapshot_date DESC) AS rn FROM v)
      WHERE rn = 1),
s AS (SELECT * FROM f WHERE snapshot_date = DATE '2026-05-31')
SELECT s.product_item_id,
  CASE WHEN m.product_item_id IS NULL THEN 'new'
       WHEN concat_ws(',', CASE WHEN s.itc_company_id IS DISTINCT FROM m.itc_company_id THEN 'itc_company_id' END,
         CASE WHEN s.product_item_sku IS DISTINCT FROM m.product_item_sku THEN 'product_item_sku' END,
         CASE WHEN s.brand_name IS DISTINCT FROM m.brand_name THEN 'brand_name' END,
         CASE WHEN s.jq1_value IS DISTINCT FROM m.jq1_value THEN 'jq1_value' END,
         CASE WHEN s.jq2_value IS DISTINCT FROM m.jq2_value THEN 'jq2_value' END,
         CASE WHEN s.jq3_value IS DISTINCT FROM m.jq3_value THEN 'jq3_value' END,
         CASE WHEN s.jq4_value IS DISTINCT FROM m.jq4_value THEN 'jq4_value' END,
         CASE WHEN s.list_price IS DISTINCT FROM m.list_price THEN 'list_price' END,
         CASE WHEN s.essential_flag IS DISTINCT FROM m.essential_flag THEN 'essential_flag' END) <> '' THEN 'modified'
       ELSE 'unchanged' END AS change_type,
  CASE WHEN m.product_item_id IS NULL THEN '' ELSE concat_ws(',',
         CASE WHEN s.itc_company_id IS DISTINCT FROM m.itc_company_id THEN 'itc_company_id' END,
         CASE WHEN s.product_item_sku IS DISTINCT FROM m.product_item_sku THEN 'product_item_sku' END,
         CASE WHEN s.brand_name IS DISTINCT FROM m.brand_name THEN 'brand_name' END,
         CASE WHEN s.jq1_value IS DISTINCT FROM m.jq1_value THEN 'jq1_value' END,
         CASE WHEN s.jq2_value IS DISTINCT FROM m.jq2_value THEN 'jq2_value' END,
         CASE WHEN s.jq3_value IS DISTINCT FROM m.jq3_value THEN 'jq3_value' END,
         CASE WHEN s.jq4_value IS DISTINCT FROM m.jq4_value THEN 'jq4_value' END,
         CASE WHEN s.list_price IS DISTINCT FROM m.list_price THEN 'list_price' END,
         CASE WHEN s.essential_flag IS DISTINCT FROM m.essential_flag THEN 'essential_flag' END) END AS changed_columns,
  s.itc_company_id, s.product_item_sku, s.brand_name, s.jq1_value, s.jq2_value, s.jq3_value, s.jq4_value,
  s.list_price, s.essential_flag
FROM s LEFT JOIN m USING (product_item_id)
"""

PRODUCT_CURRENT_UPSERT = r"""
SELECT product_item_id, snapshot_date AS last_snapshot_date, itc_company_id, product_item_sku, brand_name, jq1_value,
  jq2_value, jq3_value, jq4_value, list_price, essential_flag
FROM (SELECT DISTINCT * FROM product_feed)
QUALIFY row_number() OVER (PARTITION BY product_item_id ORDER BY snapshot_date DESC) = 1
"""

PRODUCT_MASTER_VERSIONS = r"""
WITH f AS (SELECT DISTINCT product_item_id, snapshot_date, itc_company_id, product_item_sku, brand_name, jq1_value,
             jq2_value, jq3_value, jq4_value, list_price, essential_flag FROM product_feed),
h AS (SELECT *, lag(to_json(struct_pack(itc_company_id, product_item_sku, brand_name, jq1_value, jq2_value, jq3_value,
             jq4_value, list_price, essential_flag))) OVER (PARTITION BY product_item_id ORDER BY snapshot_date) AS prev,
             to_json(struct_pack(itc_company_id, product_item_sku, brand_name, jq1_value, jq2_value, jq3_value,
             jq4_value, list_price, essential_flag)) AS cur FROM f),
v AS (SELECT *, CASE WHEN prev IS NULL THEN 'new' ELSE 'modified' END AS change_type FROM h
      WHERE prev IS NULL OR prev <> cur)
SELECT product_item_id, snapshot_date AS valid_from,
  CAST(lead(snapshot_date) OVER (PARTITION BY product_item_id ORDER BY snapshot_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
  lead(snapshot_date) OVER (PARTITION BY product_item_id ORDER BY snapshot_date) IS NULL AS is_current,
  change_type, itc_company_id, product_item_sku, brand_name, jq1_value, jq2_value, jq3_value, jq4_value,
  list_price, essential_flag
FROM v
"""
