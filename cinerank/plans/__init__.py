"""End-to-end jobs: each reads the source tables of a data folder and
returns the job's result as a DataFrame."""
