SELECT * FROM day_attribution
