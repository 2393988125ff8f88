SELECT * EXCLUDE (cid) FROM day_attribution
