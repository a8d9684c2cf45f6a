SELECT * EXCLUDE (started_at) FROM listed_points
