SELECT * FROM g_samples
