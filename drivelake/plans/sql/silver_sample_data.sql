SELECT * FROM s_sample_data
