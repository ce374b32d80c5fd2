"""Typed tables and the rows the jobs count.

Tables are parquet, one per name, under a folder given by the caller.  Only
the columns a job selects are read (parquet column pruning), and filters on
them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows the co-rating jobs count: movie and rating present.

    Repeated rows, re-ratings and out-of-range ratings all count as given.
    """
    return (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .select("user_id", "movie_id", "rating"))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows the similarity jobs use: a movie and a rating between 1 and 5."""
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").between(1, 5))


def user_movie_means(ratings: DataFrame) -> DataFrame:
    """r(u, m): the mean of a user's usable ratings of a movie."""
    return (usable_ratings(ratings).groupBy("user_id", "movie_id")
            .agg(F.avg(F.col("rating").cast("double")).alias("r")))


def counted_edges(edges: DataFrame) -> DataFrame:
    """Edge rows the graph jobs count: target and weight present.

    Repeats, parallel edges, self-loops and zero or negative weights count.
    """
    return (edges.where(F.col("dst").isNotNull() & F.col("weight").isNotNull())
            .select("src", "dst", "weight"))
