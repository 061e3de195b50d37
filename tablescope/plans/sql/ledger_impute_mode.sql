-- Ledger with text gaps filled by the most frequent value.
SELECT line_id, coalesce(invoice_no, (SELECT v FROM (SELECT invoice_no AS v, count(*) AS k FROM ledger_lines WHERE invoice_no IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS invoice_no, order_date, coalesce(due_date, (SELECT v FROM (SELECT due_date AS v, count(*) AS k FROM ledger_lines WHERE due_date IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS due_date, coalesce(customer_name, (SELECT v FROM (SELECT customer_name AS v, count(*) AS k FROM ledger_lines WHERE customer_name IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS customer_name, coalesce(region_name, (SELECT v FROM (SELECT region_name AS v, count(*) AS k FROM ledger_lines WHERE region_name IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS region_name, coalesce(product_line, (SELECT v FROM (SELECT product_line AS v, count(*) AS k FROM ledger_lines WHERE product_line IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS product_line, coalesce(channel, (SELECT v FROM (SELECT channel AS v, count(*) AS k FROM ledger_lines WHERE channel IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS channel, coalesce(sales_rep, (SELECT v FROM (SELECT sales_rep AS v, count(*) AS k FROM ledger_lines WHERE sales_rep IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS sales_rep, quantity, unit_price, discount, amount, cost, profit, coalesce(currency, (SELECT v FROM (SELECT currency AS v, count(*) AS k FROM ledger_lines WHERE currency IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS currency, coalesce(status, (SELECT v FROM (SELECT status AS v, count(*) AS k FROM ledger_lines WHERE status IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS status, is_return, coalesce(notes, (SELECT v FROM (SELECT notes AS v, count(*) AS k FROM ledger_lines WHERE notes IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)) AS notes, loaded_at FROM ledger_lines
