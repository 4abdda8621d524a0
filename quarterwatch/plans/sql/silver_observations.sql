SELECT * EXCLUDE (released_at) FROM current_observations
