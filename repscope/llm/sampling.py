"""Tables read, written and sampled by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.session import table_path, work_path

#: Rows of a join side that may be copied to every executor; beyond it the join shuffles.
SMALL_ROWS = 300_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read again.

    It is computed once and kept in columns; a lost executor costs no earlier step.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a side of a join for broadcasting if it has at most ``SMALL_ROWS`` rows of a few numbers."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= SMALL_ROWS else df


def fold(key: str, n: int) -> Column:
    """The part from 0 to n - 1 to which a row belongs, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % n, F.lit(0))


def labelled_sample(labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, chosen by a hash of the key, so always the same ones."""
    rows = labels.select(key, label).dropna()
    # First in 64 parts of each label, so that no task sorts all rows of a frequent one.
    for part in (f", crc32(CAST({key} AS STRING)) % 64", ""):
        rows = rows.selectExpr(key, label, f"row_number() OVER (PARTITION BY {label}{part} ORDER BY xxhash64({key}), {key}) AS place") \
            .where(F.col("place") <= most).drop("place")
    return rows
