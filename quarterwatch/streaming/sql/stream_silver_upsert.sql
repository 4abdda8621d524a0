SELECT * FROM current_observations
