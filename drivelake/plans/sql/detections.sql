SELECT * FROM g_detections
