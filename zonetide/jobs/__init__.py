"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that depend on the study configuration take a `study`. Jobs that write output take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
