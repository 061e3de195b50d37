-- Calendar features of the order date.
SELECT *, year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day,
       (isodow(order_date) - 1)::INT AS day_of_week, dayname(order_date) AS day_name, week(order_date)::INT AS week_of_year,
       quarter(order_date)::INT AS quarter, CASE WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM ledger_lines WHERE order_date IS NOT NULL
