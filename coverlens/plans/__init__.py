"""End-to-end jobs that turn a directory of raw tables into a result.

Every job is a function ``job(spark, source_dir, ...)`` that returns a DataFrame. Jobs that also
write files, models or reports take ``output_dir`` as their third argument, defaulting to a new
directory under ``spark.checkpoint.dir``. All other settings are keyword arguments with defaults.
"""
