-- Cleaned retailer item code of each of company 1001's products at each chain.
WITH codes AS (
  SELECT product_id, chain_id, coalesce(chain_parent_id, chain_id) AS parent_chain_id,
         trim(replace(ref_external, chr(9), ''), ' ') AS ref_external
  FROM product_ref WHERE company_id = 1001
)
SELECT * FROM codes
