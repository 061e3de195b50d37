-- Ledger rows flagged when amount lies outside the 1.5-IQR fences.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT ledger_lines.*, coalesce(ledger_lines.amount < f.lo OR ledger_lines.amount > f.hi, false) AS is_anomaly
FROM ledger_lines, (SELECT quantile_cont(amount, 0.25) - 1.5 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) AS lo, quantile_cont(amount, 0.75) + 1.5 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) AS hi FROM l) f
