-- D'Agostino-Pearson normality test per numeric ledger column.
WITH l AS (
  SELECT line_id, invoice_no, order_date, due_date, customer_name, region_name, product_line, channel, sales_rep, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, currency, status, is_return, notes, loaded_at
  FROM ledger_lines
), m AS (SELECT 'line_id' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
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
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT profit::DOUBLE AS x FROM l) WHERE x IS NOT NULL)), s AS (
  SELECT column_name, n, skewness AS g1, kurtosis AS g2, n::DOUBLE AS nn FROM m WHERE n > 8
), z AS (
  SELECT *, g1 * sqrt((nn + 1) * (nn + 3) / (6.0 * (nn - 2))) AS y,
         3.0 * (nn * nn + 27 * nn - 70) * (nn + 1) * (nn + 3) / ((nn - 2) * (nn + 5) * (nn + 7) * (nn + 9)) AS beta2,
         (g2 + 3.0 - 3.0 * (nn - 1) / (nn + 1)) / sqrt(24.0 * nn * (nn - 2) * (nn - 3) / ((nn + 1) * (nn + 1) * (nn + 3) * (nn + 5))) AS x,
         6.0 * (nn * nn - 5 * nn + 2) / ((nn + 7) * (nn + 9)) * sqrt(6.0 * (nn + 3) * (nn + 5) / (nn * (nn - 2) * (nn - 3))) AS sb1
  FROM s
), z2 AS (
  SELECT *, sqrt(2.0 * (beta2 - 1)) - 1 AS w2, 6.0 + 8.0 / sb1 * (2.0 / sb1 + sqrt(1 + 4.0 / (sb1 * sb1))) AS a FROM z
), k AS (
  SELECT column_name, n, g1, g2,
    CASE WHEN y = 0 THEN 0.0 ELSE (1.0 / sqrt(0.5 * ln(w2))) * ln(y / sqrt(2.0 / (w2 - 1)) + sqrt(power(y / sqrt(2.0 / (w2 - 1)), 2) + 1)) END AS z1,
    ((1 - 2.0 / (9.0 * a)) - sign(1 + x * sqrt(2.0 / (a - 4.0))) * cbrt((1 - 2.0 / a) / abs(1 + x * sqrt(2.0 / (a - 4.0))))) / sqrt(2.0 / (9.0 * a)) AS z2
  FROM z2
)
SELECT column_name, n, g1 AS skewness, g2 AS kurtosis, z1 * z1 + z2 * z2 AS k2, exp(-(z1 * z1 + z2 * z2) / 2) AS p,
       exp(-(z1 * z1 + z2 * z2) / 2) > 0.05 AS is_normal
FROM k
