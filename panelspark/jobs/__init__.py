"""Job entry points. Each job takes a Spark session and the feed directory, and returns a DataFrame.

Jobs that write output also take a `target` directory, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs that query the star schema build the required tables from the feeds, unless `loaded` points to the target of an
earlier refresh.

The `sql` directory contains a DuckDB reference query for each job with an exact result, and the tests compare job
output against it.
"""
