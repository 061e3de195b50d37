-- Ledger rows flagged when amount is beyond 3 sample std from the mean.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT ledger_lines.*, coalesce(f.sd > 0 AND abs(ledger_lines.amount - f.m) / f.sd > 3, false) AS is_anomaly
FROM ledger_lines, (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM l) f
