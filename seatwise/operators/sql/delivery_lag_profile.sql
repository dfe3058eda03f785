-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH lags AS (SELECT CAST(CAST(timezone('UTC', received_at) AS DATE) - event_date AS INTEGER) AS lag_days,
    CAST(count(DISTINCT event_id) AS BIGINT) AS events
  FROM usage_events GROUP BY 1)
SELECT lag_days, events, CAST(sum(events) OVER (ORDER BY lag_days) AS DOUBLE) / sum(events) OVER () AS cumulative_share
FROM lags ORDER BY lag_days
