"""Multi-label text classification stages for use in a ``pyspark.ml.Pipeline``."""
