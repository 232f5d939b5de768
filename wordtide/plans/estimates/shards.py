"""Sharding for two-stage sketch aggregation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, spark_partition_id

from wordtide.session import get_shuffle_partitions

TASKS_PER_SHARD = 4


def with_shard(df: DataFrame) -> DataFrame:
    """Add a ``shard`` column derived from the partition ID; group by it before the final merge.

    Each task produces one sketch per group. Without sharding, a low-cardinality grouping key
    would leave a few tasks merging the sketches of the entire cluster.
    """
    num_shards = math.ceil(get_shuffle_partitions(df.sparkSession) / TASKS_PER_SHARD)
    return df.withColumn("shard", pmod(spark_partition_id(), num_shards))
