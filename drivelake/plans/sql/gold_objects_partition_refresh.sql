SELECT * FROM g_objects WHERE object IN ('bicycle', 'car')
