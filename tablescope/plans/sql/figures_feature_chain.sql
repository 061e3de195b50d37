-- Log of revenue, then frequency encoding of tickers and of people.
SELECT f.*, CASE WHEN coalesce(f.revenue, 0) = -1 THEN '-inf'::DOUBLE WHEN coalesce(f.revenue, 0) < -1 THEN NULL ELSE ln(1 + coalesce(f.revenue, 0)) END AS revenue_log,
       t.k / (SELECT count(tickers) FROM company_figures)::DOUBLE AS tickers_freq,
       p.k / (SELECT count(people) FROM company_figures)::DOUBLE AS people_freq
FROM company_figures f
LEFT JOIN (SELECT tickers AS v, count(*) AS k FROM company_figures WHERE tickers IS NOT NULL GROUP BY 1) t ON f.tickers = t.v
LEFT JOIN (SELECT people AS v, count(*) AS k FROM company_figures WHERE people IS NOT NULL GROUP BY 1) p ON f.people = p.v
