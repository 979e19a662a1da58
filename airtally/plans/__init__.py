"""Job entry points. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables also accept `output`, a directory or a `Store`, which defaults to scratch storage.
"""
