-- Revenue and counted rows per calendar month of order date.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), mth AS (SELECT date_trunc('month', order_date)::DATE AS period, sum(amount) AS total, count(*) AS n FROM l
             WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT period, total, n::BIGINT AS n FROM mth
