-- Standardised unit price per ledger row.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), f AS (SELECT avg(unit_price) AS m, sqrt(var_pop(unit_price) * count(unit_price) / count(*)) AS s FROM l)
SELECT ledger_lines.*, CASE WHEN f.s = 0 THEN 0.0 ELSE (coalesce(CASE WHEN isnan(ledger_lines.unit_price) THEN NULL ELSE ledger_lines.unit_price END, f.m) - f.m) / f.s END AS unit_price_standardize
FROM ledger_lines, f
