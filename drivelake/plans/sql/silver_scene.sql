SELECT * FROM s_scene
