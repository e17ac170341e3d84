WITH main AS (SELECT vehicle, count(DISTINCT token) AS logs, count(DISTINCT location) AS locations, min(TRY_CAST(date_captured AS DATE)) AS first_date, max(TRY_CAST(date_captured AS DATE)) AS last_date FROM drive_log GROUP BY vehicle), sc AS (SELECT l.vehicle, count(DISTINCT s.token) AS scenes FROM (SELECT DISTINCT vehicle, token FROM drive_log) l JOIN scene s ON s.log_token = l.token GROUP BY l.vehicle) SELECT m.vehicle, m.logs, m.locations, coalesce(sc.scenes, 0) AS scenes, m.first_date, m.last_date FROM main m LEFT JOIN sc ON m.vehicle IS NOT DISTINCT FROM sc.vehicle
