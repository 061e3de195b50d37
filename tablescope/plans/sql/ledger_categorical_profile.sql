-- Distinct count and most common value of each ledger text column.
SELECT * FROM (
SELECT 'invoice_no' AS column_name, (SELECT count(DISTINCT invoice_no) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT invoice_no AS v, count(*) AS k FROM ledger_lines WHERE invoice_no IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no))::BIGINT AS top_count
UNION ALL
SELECT 'due_date' AS column_name, (SELECT count(DISTINCT due_date) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT due_date AS v, count(*) AS k FROM ledger_lines WHERE due_date IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE due_date IS NOT NULL GROUP BY due_date))::BIGINT AS top_count
UNION ALL
SELECT 'customer_name' AS column_name, (SELECT count(DISTINCT customer_name) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT customer_name AS v, count(*) AS k FROM ledger_lines WHERE customer_name IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE customer_name IS NOT NULL GROUP BY customer_name))::BIGINT AS top_count
UNION ALL
SELECT 'region_name' AS column_name, (SELECT count(DISTINCT region_name) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT region_name AS v, count(*) AS k FROM ledger_lines WHERE region_name IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE region_name IS NOT NULL GROUP BY region_name))::BIGINT AS top_count
UNION ALL
SELECT 'product_line' AS column_name, (SELECT count(DISTINCT product_line) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT product_line AS v, count(*) AS k FROM ledger_lines WHERE product_line IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE product_line IS NOT NULL GROUP BY product_line))::BIGINT AS top_count
UNION ALL
SELECT 'channel' AS column_name, (SELECT count(DISTINCT channel) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT channel AS v, count(*) AS k FROM ledger_lines WHERE channel IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE channel IS NOT NULL GROUP BY channel))::BIGINT AS top_count
UNION ALL
SELECT 'sales_rep' AS column_name, (SELECT count(DISTINCT sales_rep) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT sales_rep AS v, count(*) AS k FROM ledger_lines WHERE sales_rep IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE sales_rep IS NOT NULL GROUP BY sales_rep))::BIGINT AS top_count
UNION ALL
SELECT 'currency' AS column_name, (SELECT count(DISTINCT currency) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT currency AS v, count(*) AS k FROM ledger_lines WHERE currency IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE currency IS NOT NULL GROUP BY currency))::BIGINT AS top_count
UNION ALL
SELECT 'status' AS column_name, (SELECT count(DISTINCT status) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT status AS v, count(*) AS k FROM ledger_lines WHERE status IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE status IS NOT NULL GROUP BY status))::BIGINT AS top_count
UNION ALL
SELECT 'notes' AS column_name, (SELECT count(DISTINCT notes) FROM ledger_lines)::BIGINT AS n_distinct,
       (SELECT v FROM (SELECT notes AS v, count(*) AS k FROM ledger_lines WHERE notes IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS top_value,
       (SELECT max(k) FROM (SELECT count(*) AS k FROM ledger_lines WHERE notes IS NOT NULL GROUP BY notes))::BIGINT AS top_count
) WHERE n_distinct > 0
