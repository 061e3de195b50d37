-- Five most frequent sales reps and their shares among those five.
WITH t AS (SELECT sales_rep AS group_value, count(*) AS n FROM ledger_lines WHERE sales_rep IS NOT NULL GROUP BY 1 ORDER BY n DESC, group_value LIMIT 5)
SELECT row_number() OVER (ORDER BY n DESC, group_value)::INT AS rank, group_value, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS share_pct FROM t
