SELECT * FROM s_sample
