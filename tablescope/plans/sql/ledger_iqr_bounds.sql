-- Fences, outlier count and share of all rows for amount, cost and profit.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT column_name, lower_fence, upper_fence, n_outliers, pct_of_rows FROM (
SELECT 'amount' AS column_name, 0 AS o, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / (SELECT count(*) FROM ledger_lines) AS pct_of_rows
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3 FROM (SELECT amount AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'cost' AS column_name, 1 AS o, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / (SELECT count(*) FROM ledger_lines) AS pct_of_rows
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3 FROM (SELECT cost AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'profit' AS column_name, 2 AS o, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / (SELECT count(*) FROM ledger_lines) AS pct_of_rows
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3 FROM (SELECT profit AS x FROM l) WHERE x IS NOT NULL))
) ORDER BY o
