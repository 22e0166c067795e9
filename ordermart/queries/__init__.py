"""Built-in jobs and reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory is a feed archive or a warehouse root. Jobs that write tables use a new directory
under ``spark.checkpoint.dir`` unless an output directory is given.
"""
