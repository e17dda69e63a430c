"""Named jobs: each takes a Spark session and a folder of tables and returns a DataFrame."""
