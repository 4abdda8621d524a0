SELECT * FROM bronze_observations
