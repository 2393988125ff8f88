SELECT * FROM lookback_touches
