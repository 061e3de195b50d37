-- Recency, frequency and money spent per customer, with scores by share of customers doing worse.
WITH lines AS (
  SELECT DISTINCT line_id, lower(trim(customer_name, ' ')) AS customer, order_date, amount, invoice_no
  FROM ledger_lines
  WHERE customer_name IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), per AS (
  SELECT customer, date_trunc('month', min(order_date))::DATE AS first_month,
    ((SELECT max(order_date)::DATE FROM lines) - max(order_date)::DATE)::INT AS recency_days,
    count(DISTINCT invoice_no) AS n_invoices, round(sum(amount), 2) AS total
  FROM lines GROUP BY customer
), scored AS (
  SELECT *,
    1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ()) AS r_score,
    1 + (5 * (rank() OVER (ORDER BY n_invoices) - 1) // count(*) OVER ()) AS f_score,
    1 + (5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ()) AS m_score,
    rank() OVER (ORDER BY total DESC) AS value_rank
  FROM per
)
SELECT customer, first_month, recency_days, n_invoices, total, r_score, f_score, m_score,
  100 * r_score + 10 * f_score + m_score AS rfm, value_rank
FROM scored
