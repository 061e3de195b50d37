-- Ledger cleaned: medians and modes fill gaps, then whole-row repeats are dropped.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT DISTINCT line_id, coalesce(invoice_no, (SELECT v FROM (SELECT invoice_no AS v, count(*) AS k FROM ledger_lines WHERE invoice_no IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS invoice_no, order_date, coalesce(due_date, (SELECT v FROM (SELECT due_date AS v, count(*) AS k FROM ledger_lines WHERE due_date IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS due_date, coalesce(customer_name, (SELECT v FROM (SELECT customer_name AS v, count(*) AS k FROM ledger_lines WHERE customer_name IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS customer_name, coalesce(region_name, (SELECT v FROM (SELECT region_name AS v, count(*) AS k FROM ledger_lines WHERE region_name IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS region_name, coalesce(product_line, (SELECT v FROM (SELECT product_line AS v, count(*) AS k FROM ledger_lines WHERE product_line IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS product_line, coalesce(channel, (SELECT v FROM (SELECT channel AS v, count(*) AS k FROM ledger_lines WHERE channel IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS channel, coalesce(sales_rep, (SELECT v FROM (SELECT sales_rep AS v, count(*) AS k FROM ledger_lines WHERE sales_rep IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS sales_rep, coalesce(quantity::DOUBLE, (SELECT quantile_cont(quantity, 0.5) FROM l)) AS quantity, coalesce(unit_price::DOUBLE, (SELECT quantile_cont(unit_price, 0.5) FROM l)) AS unit_price, coalesce(discount::DOUBLE, (SELECT quantile_cont(discount, 0.5) FROM l)) AS discount, coalesce(amount::DOUBLE, (SELECT quantile_cont(amount, 0.5) FROM l)) AS amount, coalesce(cost::DOUBLE, (SELECT quantile_cont(cost, 0.5) FROM l)) AS cost, coalesce(profit::DOUBLE, (SELECT quantile_cont(profit, 0.5) FROM l)) AS profit, coalesce(currency, (SELECT v FROM (SELECT currency AS v, count(*) AS k FROM ledger_lines WHERE currency IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS currency, coalesce(status, (SELECT v FROM (SELECT status AS v, count(*) AS k FROM ledger_lines WHERE status IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS status, is_return, coalesce(notes, (SELECT v FROM (SELECT notes AS v, count(*) AS k FROM ledger_lines WHERE notes IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS notes, loaded_at FROM l
