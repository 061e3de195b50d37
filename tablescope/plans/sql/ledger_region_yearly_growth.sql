-- Quarterly revenue per region against the year before, and against the other regions' mean growth.
WITH lines AS (
  SELECT DISTINCT line_id, region_name, date_trunc('quarter', order_date)::DATE AS quarter, amount
  FROM ledger_lines
  WHERE region_name IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), totals AS (
  SELECT region_name, quarter, sum(amount) AS total FROM lines GROUP BY ALL
), growth AS (
  SELECT a.*, b.total AS previous_total,
    CASE WHEN b.total = 0 THEN 0 ELSE 100 * (a.total - b.total) / b.total END AS growth_pct
  FROM totals a LEFT JOIN totals b ON a.region_name = b.region_name AND b.quarter = a.quarter - INTERVAL 1 YEAR
), others AS (
  SELECT a.region_name, a.quarter, avg(b.growth_pct) AS others_growth_pct
  FROM growth a JOIN growth b ON a.quarter = b.quarter AND a.region_name <> b.region_name GROUP BY ALL
)
SELECT g.*, others_growth_pct, growth_pct > others_growth_pct AS outperforms
FROM growth g LEFT JOIN others USING (region_name, quarter)
