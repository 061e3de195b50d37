-- ln(1 + amount) per ledger row, a missing amount taken as 0.
SELECT * EXCLUDE (a), CASE WHEN a = -1 THEN '-inf'::DOUBLE WHEN a < -1 THEN NULL ELSE ln(1 + a) END AS amount_log
FROM (SELECT *, coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0) AS a FROM ledger_lines)
