"""Runnable jobs. Each takes a SparkSession and the folder holding the raw tables and
returns the job's result as a DataFrame; jobs that write tables put them under the
session's checkpoint folder."""
