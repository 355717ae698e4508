"""Whole jobs: each function takes a SparkSession and the folder holding the
input tables, reads what it needs, and returns the job's result DataFrame.
Jobs that write tables put them under ``storage.new_run_dir``."""
