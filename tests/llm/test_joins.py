"""Tests that salting spreads a hot key across partitions without changing the join result."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from tests.builders import rows


def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    skewed = spark.range(8000).selectExpr(
        "id", "IF(id % 2 = 0, 0, NULLIF(id % 500, 1)) AS key"
    )
    key_counts = (
        skewed.filter("key != 3")
        .groupBy("key")
        .agg(F.count("*").alias(ROW_COUNT_COLUMN))
    )
    joined = salted_join(skewed, key_counts, ["key"], "left")
    assert rows(joined) == rows(skewed.join(key_counts, "key", "left"))
    partition_counts = joined.groupBy(spark_partition_id()).agg(
        F.count(ROW_COUNT_COLUMN)
    )
    assert max(count for _, count in rows(partition_counts)) < 2000
