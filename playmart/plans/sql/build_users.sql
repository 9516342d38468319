-- Distinct profile and level rows of logged-in events.
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE auth = 'Logged In'
