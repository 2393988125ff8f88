SELECT *, 'reports' AS route FROM pulled_touches
UNION ALL
SELECT *, 'events' FROM lookback_touches
