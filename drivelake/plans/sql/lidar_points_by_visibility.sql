SELECT lower_visibility, higher_visibility, count(*) AS detections, avg(num_lidar_pts) AS mean_lidar_pts, avg(num_radar_pts) AS mean_radar_pts, count(*) FILTER (WHERE num_lidar_pts = 0) / count(*) AS zero_lidar_share FROM g_detections GROUP BY lower_visibility, higher_visibility
