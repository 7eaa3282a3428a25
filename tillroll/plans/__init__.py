"""Batch jobs that build and maintain the stored tables.

Jobs take their folders, dates and DataFrames as arguments. A job's companion ``(spark, data_dir)``
function runs it on a whole folder of source tables, writes to a temporary lake, and returns the
stored output.
"""
