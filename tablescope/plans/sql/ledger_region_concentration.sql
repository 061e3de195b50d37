-- Share of revenue held by the top fifth of regions.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT region_name, coalesce(sum(amount), 0) AS total FROM l WHERE region_name IS NOT NULL GROUP BY 1),
r AS (SELECT total, row_number() OVER (ORDER BY total DESC, region_name) AS rank FROM t),
s AS (SELECT count(*) AS n_groups, floor(0.2 * count(*))::BIGINT AS n_top, sum(total) AS all_total FROM t),
p AS (SELECT n_groups, n_top, CASE WHEN n_top = 0 THEN 0.0 ELSE 100.0 * (SELECT coalesce(sum(total), 0) FROM r WHERE rank <= n_top) / nullif(all_total, 0) END AS pct FROM s)
SELECT 'region_name' AS dimension, 'amount' AS metric, n_groups::BIGINT AS n_groups, n_top, pct AS top_share_pct,
       CASE WHEN pct IS NULL THEN 'moderate' WHEN pct > 80 THEN 'high' WHEN pct < 50 THEN 'balanced' ELSE 'moderate' END AS level FROM p
