SELECT * FROM s_instance
