-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT DISTINCT event_id, subscription_id, user_id, event_date, event_type, received_at FROM usage_events
