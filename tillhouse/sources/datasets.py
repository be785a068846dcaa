"""Input datasets for the built-in queries, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))
