SELECT * FROM s_category
