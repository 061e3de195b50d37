-- Regions and product lines by every money column, ranked, with top and bottom three.
WITH lines AS (
  SELECT 'region_name' AS dimension, region_name AS group_value, * FROM ledger_lines
  UNION ALL
  SELECT 'product_line', product_line, * FROM ledger_lines
), m AS (
  SELECT dimension, group_value, unnest([
    {'metric': 'unit_price', 'x': unit_price}, {'metric': 'amount', 'x': amount}, {'metric': 'cost', 'x': cost}, {'metric': 'profit', 'x': profit}
  ], recursive := true) FROM lines WHERE group_value IS NOT NULL
), t AS (
  SELECT metric, dimension, group_value, coalesce(sum(x) FILTER (NOT isnan(x)), 0) AS total, count(x) FILTER (NOT isnan(x)) AS n FROM m GROUP BY ALL
)
SELECT metric, dimension, group_value, total, n, CASE WHEN n > 0 THEN total / n END AS mean,
  row_number() OVER w::INT AS rank, row_number() OVER w <= 3 AS is_top, row_number() OVER w > count(*) OVER (PARTITION BY metric, dimension) - 3 AS is_bottom
FROM t WINDOW w AS (PARTITION BY metric, dimension ORDER BY total DESC, group_value)
