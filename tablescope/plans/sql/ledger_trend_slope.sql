-- Monthly trend slope of mean amount, cost and profit.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), s AS (
  SELECT 'amount' AS metric, 0 AS o, date_trunc('month', order_date) AS period, avg(amount) AS mean FROM l WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 3
UNION ALL
  SELECT 'cost' AS metric, 1 AS o, date_trunc('month', order_date) AS period, avg(cost) AS mean FROM l WHERE order_date IS NOT NULL AND cost IS NOT NULL GROUP BY 3
UNION ALL
  SELECT 'profit' AS metric, 2 AS o, date_trunc('month', order_date) AS period, avg(profit) AS mean FROM l WHERE order_date IS NOT NULL AND profit IS NOT NULL GROUP BY 3
),
n AS (SELECT *, (row_number() OVER (PARTITION BY metric ORDER BY period) - 1)::DOUBLE AS i FROM s)
SELECT metric, count(*)::INT AS k, regr_slope(mean, i) AS slope, abs(regr_slope(mean, i)) AS abs_slope,
       CASE WHEN regr_slope(mean, i) > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
FROM n GROUP BY metric, o HAVING count(*) >= 2 ORDER BY o
