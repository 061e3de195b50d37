-- Discount in five equal-width, right-closed bins.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), f AS (SELECT min(discount) AS lo, max(discount) AS hi FROM l)
SELECT ledger_lines.* EXCLUDE (d), (CASE WHEN d IS NULL THEN NULL WHEN f.hi = f.lo THEN 2 ELSE
   (CASE WHEN f.lo + 1 * (f.hi - f.lo) / 5 < d THEN 1 ELSE 0 END) + (CASE WHEN f.lo + 2 * (f.hi - f.lo) / 5 < d THEN 1 ELSE 0 END)
 + (CASE WHEN f.lo + 3 * (f.hi - f.lo) / 5 < d THEN 1 ELSE 0 END) + (CASE WHEN f.lo + 4 * (f.hi - f.lo) / 5 < d THEN 1 ELSE 0 END) END)::INT AS discount_bin_5
FROM (SELECT *, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS d FROM ledger_lines) ledger_lines, f
