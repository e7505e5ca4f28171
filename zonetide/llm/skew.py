"""A salted lookup join that keeps partitions balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from zonetide.llm.frames import unique_column_name

ROWS_PER_SALT = 512
MAX_HOT_KEYS = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_aware_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add the lookup value for each row's key as `output_col`, or null if there is no match.

    `lookup` must be a materialized table with one row per `key`, holding its `value` and `weight`
    (the number of rows with that key). Hot keys are salted across several partitions, with the
    value replicated for each salt. Null keys are salted too. Only the `MAX_HOT_KEYS` most frequent
    keys are broadcast; any other key accounts for at most `1 / MAX_HOT_KEYS` of the rows.
    """
    join_key, salt_col, num_salts_col = (
        unique_column_name(prefix, df) for prefix in ("join_key", "salt", "salts")
    )
    num_partitions = get_shuffle_partitions(df)
    lookup = lookup.select(col("key").alias(join_key), "value", "weight")
    hot_keys = broadcast(
        lookup.filter(col("weight") > ROWS_PER_SALT)
        .orderBy(desc("weight"), join_key)
        .limit(MAX_HOT_KEYS)
        .withColumn(
            num_salts_col,
            least(ceil(col("weight") / ROWS_PER_SALT), lit(num_partitions)),
        )
        .select(join_key, num_salts_col)
    )
    num_salts = coalesce(num_salts_col, lit(1))
    salted_lookup = lookup.join(hot_keys, join_key, "left").select(
        join_key,
        explode(sequence(lit(0), num_salts - 1)).alias(salt_col),
        col("value").alias(output_col),
    )
    # Unlike a random salt, the partition ID is stable across task retries.
    salt = spark_partition_id() % when(isnull(join_key), num_partitions).otherwise(
        num_salts
    )
    salted_df = (
        df.withColumn(join_key, key)
        .join(hot_keys, join_key, "left")
        .withColumn(salt_col, salt)
    )
    return salted_df.join(salted_lookup, [join_key, salt_col], "left").drop(
        join_key, salt_col, num_salts_col
    )
