SELECT * FROM (SELECT c.token, c.nbr_annotations AS declared, (SELECT count(DISTINCT a.token) FROM sample_annotation a WHERE a.instance_token = c.token) AS actual FROM (SELECT DISTINCT token, nbr_annotations FROM object_instance) c) WHERE declared IS NULL OR declared <> actual
