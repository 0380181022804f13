"""End-to-end jobs over the input tables.

Each module holds a job as a function of DataFrames, plus ``*_job(spark,
data_dir)`` functions that read the tables from a folder, run the job, write
what the job writes and return the result as a DataFrame.
"""
