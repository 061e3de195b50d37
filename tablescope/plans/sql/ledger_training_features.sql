WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, line_id % 5 AS fold, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
    coalesce(customer_name, 'Missing') AS v0, coalesce(sales_rep, 'Missing') AS v1, coalesce(product_line, 'Missing') AS v2,
    coalesce(region_name, 'Missing') AS v3, coalesce(channel, 'Missing') AS v4
  FROM ledger_lines),
slots AS (
  SELECT i, v, row_number() OVER (ORDER BY i, v) - 1 AS slot FROM (
    SELECT 0 AS i, v0 AS v FROM lines UNION SELECT 1, v1 FROM lines UNION SELECT 2, v2 FROM lines UNION SELECT 3, v3 FROM lines UNION SELECT 4, v4 FROM lines)),
folds AS (SELECT DISTINCT fold FROM lines),
overall AS (SELECT f.fold, avg(amount) AS m FROM folds f JOIN lines l ON l.fold <> f.fold GROUP BY f.fold),
m0 AS (SELECT f.fold, v0 AS v, avg(amount) AS m FROM folds f JOIN lines l ON l.fold <> f.fold GROUP BY ALL),
m1 AS (SELECT f.fold, v1 AS v, avg(amount) AS m FROM folds f JOIN lines l ON l.fold <> f.fold GROUP BY ALL),
m2 AS (SELECT f.fold, v2 AS v, avg(amount) AS m FROM folds f JOIN lines l ON l.fold <> f.fold GROUP BY ALL)
SELECT line_id, amount, [s0.slot, s1.slot, s2.slot, s3.slot, s4.slot] AS slots,
  coalesce(m0.m, o.m) AS customer_mean, coalesce(m1.m, o.m) AS rep_mean, coalesce(m2.m, o.m) AS product_mean
FROM lines l
JOIN slots s0 ON s0.i = 0 AND s0.v = v0 JOIN slots s1 ON s1.i = 1 AND s1.v = v1 JOIN slots s2 ON s2.i = 2 AND s2.v = v2
JOIN slots s3 ON s3.i = 3 AND s3.v = v3 JOIN slots s4 ON s4.i = 4 AND s4.v = v4
LEFT JOIN overall o ON o.fold = l.fold
LEFT JOIN m0 ON m0.fold = l.fold AND m0.v = v0 LEFT JOIN m1 ON m1.fold = l.fold AND m1.v = v1 LEFT JOIN m2 ON m2.fold = l.fold AND m2.v = v2
