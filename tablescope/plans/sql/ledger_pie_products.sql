-- Revenue per product line and its share of the total.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), t AS (SELECT product_line AS label, coalesce(sum(amount), 0) AS total FROM l WHERE product_line IS NOT NULL GROUP BY 1)
SELECT label, total, 100.0 * total / nullif(sum(total) OVER (), 0) AS share_pct FROM t
