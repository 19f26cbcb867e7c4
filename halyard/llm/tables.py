"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.session import unique_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written once as Parquet in the shared folder and read again.

    It cuts the lineage, so that lost executors cost no recomputation, and lets later steps read it several times.
    """
    path = unique_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stored_by(table: DataFrame, key: str) -> DataFrame:
    """The same, bucketed by a column: joins and groupings on it then read the table without a shuffle.

    The catalog's entry goes at once; the files stay, as the result reads them.
    """
    spark = table.sparkSession
    path = unique_path(spark, "buckets")
    name = "buckets_" + uuid.uuid4().hex
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(name)
    held = spark.table(name)
    held.schema  # resolves the files before the entry goes
    spark.sql(f"DROP TABLE {name}")
    return held


#: A key that holds more than this share of all rows is looked up by broadcast; there can be only 1000 such keys.
HOT_SHARE = 0.001


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``table``, which has one row for each key and tells in ``rows`` how many rows hold it.

    The few keys that hold a large share of the rows are broadcast, so none of them gathers its rows in one task. Both
    inputs are read twice. Null keys find nothing.
    """
    total = table.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    hot = table.where(F.col("rows") > HOT_SHARE * total).drop("rows")
    cold = table.where(F.col("rows") <= HOT_SHARE * total).drop("rows")
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(cold, key))
