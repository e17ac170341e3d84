SELECT * FROM (SELECT c.token, c.nbr_samples AS declared, (SELECT count(DISTINCT s.token) FROM scene_sample s WHERE s.scene_token = c.token) AS actual FROM (SELECT DISTINCT token, nbr_samples FROM scene) c) WHERE declared IS NULL OR declared <> actual
