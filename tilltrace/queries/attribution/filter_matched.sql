SELECT * FROM day_attribution WHERE cid IS NOT NULL
