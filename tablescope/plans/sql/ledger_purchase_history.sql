-- What was known of a line's customer at its order date.
WITH lines AS (
  SELECT DISTINCT line_id, customer_name, order_date, CASE WHEN NOT isnan(amount) THEN amount END AS amount,
    CASE WHEN NOT isnan(cost) THEN cost END AS cost, lower(trim(customer_name, ' ')) AS customer
  FROM ledger_lines
), dated AS (
  SELECT line_id,
    max(order_date) OVER (PARTITION BY customer ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS last_at,
    coalesce(sum(amount) OVER (PARTITION BY customer ORDER BY order_date), 0) AS spent_to_date,
    avg(amount) OVER (PARTITION BY customer ORDER BY order_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW) AS average_90d
  FROM lines WHERE customer IS NOT NULL AND order_date IS NOT NULL
)
SELECT line_id, customer_name, order_date, amount, date_diff('day', last_at, order_date) AS days_since_last,
  spent_to_date, average_90d, CASE WHEN amount <> 0 THEN (amount - cost) / amount END AS margin
FROM lines LEFT JOIN dated USING (line_id)
