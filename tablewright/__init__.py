"""tablewright: Spark-native profiling, cleaning, outlier detection, feature
encoding and classification jobs over tabular data.

Every operator takes a DataFrame (or a SparkSession and a folder of Parquet
tables) and returns a DataFrame or a fitted Spark ML model, so that the work
runs on the cluster and the driver only sees small, bounded results.
"""

__version__ = "0.1.0"
