-- Revenue per region and per product line, ranked, with top and bottom three.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (
  SELECT 'region_name' AS dimension, region_name AS group_value, coalesce(sum(amount), 0) AS total, count(amount) AS n FROM l WHERE region_name IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'product_line', product_line, coalesce(sum(amount), 0), count(amount) FROM l WHERE product_line IS NOT NULL GROUP BY 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY total DESC, group_value)::INT AS rank, count(*) OVER (PARTITION BY dimension) AS groups FROM t)
SELECT dimension, group_value, total, n::BIGINT AS n, CASE WHEN n > 0 THEN total / n END AS mean, rank, rank <= 3 AS is_top, rank > groups - 3 AS is_bottom FROM r
