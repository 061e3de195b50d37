-- Descriptive statistics of every numeric ledger column.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
)
SELECT * FROM (
SELECT 'line_id' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT line_id::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
UNION ALL
SELECT 'quantity' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT quantity::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
UNION ALL
SELECT 'unit_price' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT unit_price::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
UNION ALL
SELECT 'discount' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT discount::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
UNION ALL
SELECT 'amount' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT amount::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
UNION ALL
SELECT 'cost' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT cost::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
UNION ALL
SELECT 'profit' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis,
       min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT profit::DOUBLE AS x FROM l) WHERE x IS NOT NULL)
) WHERE n > 0
