-- One-row executive summary of the ledger.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT region_name AS g, coalesce(sum(amount), 0) AS total FROM l WHERE region_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, g) AS rank FROM t),
s AS (SELECT count(*) AS n_rows, coalesce(sum(amount), 0) AS total, avg(amount) AS mean FROM l),
m AS (SELECT count_if(line_id IS NULL) + count_if(invoice_no IS NULL) + count_if(order_date IS NULL) + count_if(due_date IS NULL) + count_if(customer_name IS NULL) + count_if(region_name IS NULL) + count_if(product_line IS NULL) + count_if(channel IS NULL) + count_if(sales_rep IS NULL) + count_if(quantity IS NULL) + count_if(unit_price IS NULL OR isnan(unit_price)) + count_if(discount IS NULL OR isnan(discount)) + count_if(amount IS NULL OR isnan(amount)) + count_if(cost IS NULL OR isnan(cost)) + count_if(profit IS NULL OR isnan(profit)) + count_if(currency IS NULL) + count_if(status IS NULL) + count_if(is_return IS NULL) + count_if(notes IS NULL) + count_if(loaded_at IS NULL) AS missing FROM ledger_lines),
k AS (SELECT greatest(1, count(*) // 5) AS n_top, sum(total) AS all_total FROM t)
SELECT n_rows::BIGINT AS n_rows, 20 AS n_columns, s.total, s.mean, (SELECT g FROM r WHERE rank = 1) AS top_group,
       100.0 * missing / (n_rows * 20) AS missing_pct,
       CASE WHEN 100.0 * missing / (n_rows * 20) < 1 THEN 'excellent' WHEN 100.0 * missing / (n_rows * 20) < 5 THEN 'good' ELSE 'needs_attention' END AS completeness,
       n_top::INT AS n_top_groups, 100.0 * (SELECT sum(total) FROM r WHERE rank <= k.n_top) / nullif(k.all_total, 0) AS top_share_pct
FROM s, m, k
