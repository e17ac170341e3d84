SELECT category, count(*) FILTER (WHERE (coalesce(num_lidar_pts, 0) > 0) <> (coalesce(num_radar_pts, 0) > 0)) AS mismatches, count(*) AS detections, count(*) FILTER (WHERE (coalesce(num_lidar_pts, 0) > 0) <> (coalesce(num_radar_pts, 0) > 0)) / count(*) AS mismatch_rate, CAST(rank() OVER (ORDER BY count(*) FILTER (WHERE (coalesce(num_lidar_pts, 0) > 0) <> (coalesce(num_radar_pts, 0) > 0)) DESC) AS INTEGER) AS rank FROM g_detections GROUP BY category
