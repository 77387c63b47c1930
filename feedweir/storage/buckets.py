"""A lookup table partitioned by hash bucket, so looking up a few keys reads a few small files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from feedweir.storage.scratch import new_scratch_path

ROWS_PER_BUCKET = 2000
MAX_BUCKETS = 8192


class BucketedDataset:
    """A copy of ``rows`` in the scratch directory, partitioned by the hash bucket of ``keys``."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        spark = rows.sparkSession
        num_buckets = min(rows.count() // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
        self._bucket = pmod(F.hash(*keys), lit(num_buckets))
        bucketed_df = rows.withColumn("bucket", self._bucket)
        path = new_scratch_path(spark, "buckets")
        bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(path)
        self._stored = spark.read.schema(bucketed_df.schema).parquet(path)

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]
        return self._stored.filter(col("bucket").isin(buckets)).drop("bucket")
