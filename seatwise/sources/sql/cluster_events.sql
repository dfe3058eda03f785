-- Reference result, in DuckDB SQL.
SELECT event_id, subscription_id, user_id, event_date, event_type, received_at FROM usage_events
