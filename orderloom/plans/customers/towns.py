"""Normalise spelling variants of delivery town names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from orderloom.functions.names import to_ascii_identifier, normalise_column
from orderloom.sources.tables import read_table


def aggregate_by_town(lines: DataFrame) -> DataFrame:
    """Return one row per normalised town. Lines are pre-aggregated so the Python UDF sees each spelling once."""
    spellings = lines.groupBy("city").agg(
        count("*").alias("lines"), F.min("line_id").alias("first_line")
    )
    return (
        spellings.withColumn("city_key", normalise_column("city"))
        .groupBy("city_key")
        .agg(
            min_by("city", "first_line").alias("first_spelling"),
            to_ascii_identifier("city_key").alias("ascii_key"),
            count("city").alias("spellings"),
            F.sum("lines").alias("line_count"),
        )
    )


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery towns, each with its first spelling and an ASCII identifier."""
    return aggregate_by_town(read_table(spark, data_dir, "order_lines"))
