-- First buyers of a product line per month, and how many of them buy it in each later month.
WITH bought AS (
  SELECT DISTINCT lower(trim(customer_name, ' ')) AS customer, product_line, date_trunc('month', order_date)::DATE AS month
  FROM ledger_lines WHERE customer_name IS NOT NULL AND product_line IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT *, min(month) OVER (PARTITION BY customer, product_line) AS cohort FROM bought
), sizes AS (
  SELECT product_line, cohort, count(DISTINCT customer) AS n_customers FROM firsts GROUP BY ALL
), grid AS (
  SELECT *, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM bought)) + 1)) AS months_since FROM sizes
), active AS (
  SELECT product_line, cohort, date_diff('month', cohort, month) AS months_since, count(*) AS n FROM firsts GROUP BY ALL
)
SELECT product_line, cohort, months_since, n_customers, coalesce(n, 0) AS n_active,
  100.0::DOUBLE * coalesce(n, 0) / n_customers AS retention_pct
FROM grid LEFT JOIN active USING (product_line, cohort, months_since)
