"""DataFrame operators and ``pyspark.ml`` stages of the risk workflow."""
