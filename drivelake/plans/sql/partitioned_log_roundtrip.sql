SELECT * FROM s_log
