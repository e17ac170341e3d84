SELECT * FROM g_objects
