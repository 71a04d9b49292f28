"""End-to-end jobs. Each takes a session and the folder of input tables, runs on Spark and
returns the job's result as a DataFrame (streams are drained first and their sink read back)."""
