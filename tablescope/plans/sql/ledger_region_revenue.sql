-- Revenue and row count per region, a missing region forming its own group.
SELECT region_name, sum(amount)::DOUBLE AS total_amount, count(*)::BIGINT AS n_rows FROM ledger_lines GROUP BY region_name
