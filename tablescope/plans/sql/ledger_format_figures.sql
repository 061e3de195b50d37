-- Row count, distinct line ids and amount total, the same for each file format.
SELECT f.format, s.n_rows, s.n_line_ids, s.amount_total FROM (VALUES ('parquet'), ('csv'), ('json')) f(format),
  (SELECT count(*)::BIGINT AS n_rows, count(DISTINCT line_id)::BIGINT AS n_line_ids, sum(amount) AS amount_total FROM ledger_lines) s
