"""MLlib models trained on features derived in Spark from match results and event logs."""
