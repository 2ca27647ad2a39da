"""Entry points that write tables. Each takes ``(spark, data_dir, out_dir)`` and returns a DataFrame.

If ``out_dir`` is omitted, the job writes to a temporary directory that lasts as long as the Spark application.
"""
