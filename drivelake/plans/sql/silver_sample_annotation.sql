SELECT * FROM s_sample_annotation
