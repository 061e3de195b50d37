-- One 0/1 column per region value (missing as Missing), replacing the region.
SELECT * EXCLUDE (region_name, r), CASE WHEN r = 'Central' THEN 1 ELSE 0 END AS region_name_Central, CASE WHEN r = 'East' THEN 1 ELSE 0 END AS region_name_East, CASE WHEN r = 'Islands' THEN 1 ELSE 0 END AS region_name_Islands, CASE WHEN r = 'Missing' THEN 1 ELSE 0 END AS region_name_Missing, CASE WHEN r = 'North' THEN 1 ELSE 0 END AS region_name_North, CASE WHEN r = 'South' THEN 1 ELSE 0 END AS region_name_South, CASE WHEN r = 'West' THEN 1 ELSE 0 END AS region_name_West
FROM (SELECT *, coalesce(region_name, 'Missing') AS r FROM ledger_lines)
