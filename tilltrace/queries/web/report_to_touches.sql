SELECT * FROM hit_touches
