-- Guessed role of every ledger column from its name and type.
SELECT 'line_id' AS column_name, 1 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, true AS is_key, false AS is_metric_hint, false AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'invoice_no' AS column_name, 2 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT invoice_no) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT invoice_no) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'order_date' AS column_name, 3 AS position, 'timestamp'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, false AS is_dimension, true AS is_time
UNION ALL
SELECT 'due_date' AS column_name, 4 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT due_date) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT due_date) FROM ledger_lines) < 50 AS is_dimension, true AS is_time
UNION ALL
SELECT 'customer_name' AS column_name, 5 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT customer_name) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT customer_name) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'region_name' AS column_name, 6 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT region_name) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT region_name) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'product_line' AS column_name, 7 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT product_line) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT product_line) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'channel' AS column_name, 8 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT channel) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT channel) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'sales_rep' AS column_name, 9 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT sales_rep) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, true AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT sales_rep) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'quantity' AS column_name, 10 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'unit_price' AS column_name, 11 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, true AS is_metric_hint, true AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'discount' AS column_name, 12 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'amount' AS column_name, 13 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, true AS is_metric_hint, true AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'cost' AS column_name, 14 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, true AS is_metric_hint, true AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'profit' AS column_name, 15 AS position, 'numeric'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, true AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'currency' AS column_name, 16 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT currency) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT currency) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'status' AS column_name, 17 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT status) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT status) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'is_return' AS column_name, 18 AS position, NULL::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, false AS is_dimension, false AS is_time
UNION ALL
SELECT 'notes' AS column_name, 19 AS position, 'string'::VARCHAR AS type_class, (SELECT count(DISTINCT notes) FROM ledger_lines)::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, (SELECT count(DISTINCT notes) FROM ledger_lines) < 50 AS is_dimension, false AS is_time
UNION ALL
SELECT 'loaded_at' AS column_name, 20 AS position, 'timestamp'::VARCHAR AS type_class, NULL::BIGINT AS n_distinct, false AS is_key, false AS is_metric_hint, false AS is_metric, false AS is_dimension, true AS is_time
