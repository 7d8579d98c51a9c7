"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the raw tables as ``<name>.parquet``.  The jobs chain
the operators of :mod:`riskloom.operators`; SQL constants beside them state
the same results in plain SQL over the raw tables and are used as tests.
"""
