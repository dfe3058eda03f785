-- One row per person, subscription and day, in DuckDB SQL.
SELECT subscription_id, user_id, event_date, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events, min(received_at) AS first_received_at
FROM usage_events GROUP BY subscription_id, user_id, event_date
