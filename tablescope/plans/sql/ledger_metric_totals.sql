-- Sum and mean of every metric column of the ledger.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT 'unit_price' AS column_name, coalesce(sum(unit_price), 0)::DOUBLE AS total, avg(unit_price) AS mean FROM l
UNION ALL
SELECT 'amount' AS column_name, coalesce(sum(amount), 0)::DOUBLE AS total, avg(amount) AS mean FROM l
UNION ALL
SELECT 'cost' AS column_name, coalesce(sum(cost), 0)::DOUBLE AS total, avg(cost) AS mean FROM l
UNION ALL
SELECT 'profit' AS column_name, coalesce(sum(profit), 0)::DOUBLE AS total, avg(profit) AS mean FROM l
