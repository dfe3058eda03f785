-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT min(category) AS category, list_sort(list(DISTINCT category)) AS spellings, CAST(count(*) AS BIGINT) AS tools
FROM tools GROUP BY lower(strip_accents(category)) HAVING count(DISTINCT category) >= 2
