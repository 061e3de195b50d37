-- Per numeric ledger column: values outside the 1.5-IQR fences.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT * FROM (
SELECT 'line_id' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT line_id::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'quantity' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT quantity::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'unit_price' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT unit_price::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'discount' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT discount::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'amount' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT amount::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'cost' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT cost::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
UNION ALL
SELECT 'profit' AS column_name, count(x)::BIGINT AS n_values,
       count_if(x < lo OR x > hi)::BIGINT AS n_outliers, 100.0 * count_if(x < lo OR x > hi) / count(x) AS pct_outliers,
       min(x) AS min, max(x) AS max, any_value(lo) AS lower_fence, any_value(hi) AS upper_fence
FROM (SELECT x, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT x, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
            FROM (SELECT profit::DOUBLE AS x FROM l) WHERE x IS NOT NULL))
) WHERE n_values >= 10
