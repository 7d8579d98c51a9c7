"""riskloom: customer credit-risk analytics on Apache Spark.

Turns raw payment transactions into profiles, customer features, an RFM-based
proxy risk label, tuned MLlib classifiers and 300-850 credit scores.  Every
step is a DataFrame operator or a ``pyspark.ml`` stage, so Catalyst plans the
work and executors hold the rows.
"""

__version__ = "0.1.0"
