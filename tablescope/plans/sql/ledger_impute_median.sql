-- Ledger with numeric gaps (NULL and NaN) filled by exact medians.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, coalesce(quantity::DOUBLE, (SELECT quantile_cont(quantity, 0.5) FROM l)) AS quantity, coalesce(unit_price::DOUBLE, (SELECT quantile_cont(unit_price, 0.5) FROM l)) AS unit_price, coalesce(discount::DOUBLE, (SELECT quantile_cont(discount, 0.5) FROM l)) AS discount, coalesce(amount::DOUBLE, (SELECT quantile_cont(amount, 0.5) FROM l)) AS amount, coalesce(cost::DOUBLE, (SELECT quantile_cont(cost, 0.5) FROM l)) AS cost, coalesce(profit::DOUBLE, (SELECT quantile_cont(profit, 0.5) FROM l)) AS profit, currency, status, is_return, notes, loaded_at FROM l
