-- Ledger text columns whose every present value is an ISO date or timestamp.
SELECT column_name, position FROM (
SELECT 'invoice_no' AS column_name, 2 AS position, count_if(invoice_no IS NOT NULL AND NOT (regexp_matches(invoice_no, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(invoice_no, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(invoice_no, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(invoice_no, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(invoice_no, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'due_date' AS column_name, 4 AS position, count_if(due_date IS NOT NULL AND NOT (regexp_matches(due_date, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(due_date, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(due_date, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(due_date, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(due_date, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'customer_name' AS column_name, 5 AS position, count_if(customer_name IS NOT NULL AND NOT (regexp_matches(customer_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(customer_name, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(customer_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(customer_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(customer_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'region_name' AS column_name, 6 AS position, count_if(region_name IS NOT NULL AND NOT (regexp_matches(region_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(region_name, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(region_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(region_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(region_name, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'product_line' AS column_name, 7 AS position, count_if(product_line IS NOT NULL AND NOT (regexp_matches(product_line, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(product_line, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(product_line, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(product_line, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(product_line, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'channel' AS column_name, 8 AS position, count_if(channel IS NOT NULL AND NOT (regexp_matches(channel, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(channel, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(channel, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(channel, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(channel, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'sales_rep' AS column_name, 9 AS position, count_if(sales_rep IS NOT NULL AND NOT (regexp_matches(sales_rep, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(sales_rep, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(sales_rep, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(sales_rep, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(sales_rep, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'currency' AS column_name, 16 AS position, count_if(currency IS NOT NULL AND NOT (regexp_matches(currency, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(currency, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(currency, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(currency, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(currency, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'status' AS column_name, 17 AS position, count_if(status IS NOT NULL AND NOT (regexp_matches(status, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(status, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(status, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(status, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(status, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
UNION ALL
SELECT 'notes' AS column_name, 19 AS position, count_if(notes IS NOT NULL AND NOT (regexp_matches(notes, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$') AND try_cast(substr(notes, 1, 10) AS DATE) IS NOT NULL AND coalesce(try_cast(nullif(regexp_extract(notes, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 5), '') AS INT), 0) <= 23 AND coalesce(try_cast(nullif(regexp_extract(notes, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 6), '') AS INT), 0) <= 59 AND coalesce(try_cast(nullif(regexp_extract(notes, '^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?$', 8), '') AS INT), 0) <= 59)) AS bad FROM ledger_lines
) WHERE bad = 0
