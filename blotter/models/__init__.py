"""Models trained on incident data, using counts pre-aggregated in Spark."""
