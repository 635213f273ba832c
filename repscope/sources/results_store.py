"""The scored-comment store: Parquet folders by product, and a list of the current ones.

* Every write puts its products' rows into new folders, named by the write and by
  ``product_key``, a checksum of the product. So any product name (slashes,
  percent signs, hundreds of characters) is safe as a path; the name itself is kept as a
  column. Products share 64 keys, and each product's rows lie together in one folder: a write
  costs time for its rows, not for a folder and a file of every product.
* The list says for each product which write holds its rows, and how many. A new list
  is published when all rows are in place (see ``versions``): until then, and after a
  failure at any point, readers see the store as it was.
* A rewritten product is replaced as a whole, others are untouched, and a cleared one
  leaves the list. Writers of different products may work at the same time.
* One product is read from its own folder, without listing any other. Rows are sorted by
  product there, so Parquet skips most of those of other products.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.sources import versions

#: Folders that the products of a write share.
KEYS = 64
STORE_COLUMNS = ["product", "seq", "country", "updated_at", "text", "sentiment", "partition", "offset"]
_TYPES = {"product": "STRING", "seq": "BIGINT", "country": "STRING", "updated_at": "STRING", "text": "STRING",
          "sentiment": "INT", "partition": "INT", "offset": "BIGINT"}
STORE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in _TYPES.items()) + ", write STRING, product_key STRING"
LIST_SCHEMA = "product STRING, product_key STRING, write STRING, rows BIGINT"


def product_key(product: Column) -> Column:
    return F.coalesce((F.crc32(F.encode(product, "UTF-8")) % KEYS).cast("string"), F.lit("null"))


def _conform(rows: DataFrame) -> DataFrame:
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _TYPES.items()])


def write_results(rows: DataFrame, root: str, clear_products: DataFrame | None = None) -> None:
    """Replace, for every product in ``rows`` (and in ``clear_products``), its stored rows."""
    spark, write = rows.sparkSession, f"w{uuid.uuid4().hex[:16]}"
    # The rebalance hint clusters each folder's rows into few files while
    # adaptive execution splits a hot product over several writers.
    (_conform(rows).withColumn("product_key", product_key(F.col("product")))
     .hint("rebalance", "product_key").sortWithinPartitions("product_key", "product")
     .write.partitionBy("product_key").parquet(f"{root}/rows/write={write}"))
    new = (spark.read.schema(STORE_SCHEMA.replace(", write STRING", "")).parquet(f"{root}/rows/write={write}")
           .groupBy("product", "product_key").agg(F.count(F.lit(1)).alias("rows"))
           .select("product", "product_key", F.lit(write).alias("write"), "rows"))
    changed = new.select(F.col("product").alias("changed"))
    if clear_products is not None:
        changed = changed.union(clear_products.select("product"))
    number = 0
    while not number or not versions.publish(kept.unionByName(new), f"{root}/products", number):
        # Another write may have been published since; this one then adds to its list.
        number = versions.next_number(spark, f"{root}/products")
        kept = stored_products(spark, root, all_columns=True).join(changed, F.col("product").eqNullSafe(F.col("changed")), "left_anti")


def stored_products(spark: SparkSession, root: str, all_columns: bool = False) -> DataFrame:
    """Products with stored rows and their row counts, read from the list alone."""
    listed = versions.read_version(spark, f"{root}/products", LIST_SCHEMA)
    return listed if all_columns else listed.select("product", "rows")


def read_results(spark: SparkSession, root: str, product: str | None = None,
                 columns: list[str] | None = None, products: DataFrame | None = None) -> DataFrame:
    """Stored rows: all, those of one ``product``, or those of ``products`` (a ``product`` column)."""
    listed = stored_products(spark, root, all_columns=True)
    reader = spark.read.schema(STORE_SCHEMA).option("basePath", f"{root}/rows")
    if product is not None:
        found = listed.where(F.col("product") == product).first()
        if found is None:
            return spark.createDataFrame([], STORE_SCHEMA).select(*(columns or STORE_COLUMNS))
        rows = reader.parquet(f"{root}/rows/write={found.write}/product_key={found.product_key}") \
            .where((F.col("product_key") == found.product_key) & F.col("product").eqNullSafe(F.lit(product)))
        return rows.select(*(columns or STORE_COLUMNS))
    if products is not None:
        asked = products.select(F.col("product").alias("asked"))
        listed = listed.join(asked, F.col("product").eqNullSafe(F.col("asked")), "left_semi")
    writes = [row.write for row in listed.select("write").distinct().collect()]
    if not writes:
        return spark.createDataFrame([], STORE_SCHEMA).select(*(columns or STORE_COLUMNS))
    rows = reader.parquet(*[f"{root}/rows/write={write}" for write in writes])
    current = listed.select(F.col("product").alias("current"), F.col("write").alias("current_write"))
    return (rows.join(current, F.col("product").eqNullSafe(F.col("current")) & (F.col("write") == F.col("current_write")), "left_semi")
            .select(*(columns or STORE_COLUMNS)))
