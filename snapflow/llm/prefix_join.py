"""Sort-merge range join that matches each key with all of its prefixes.

The keys that start with a prefix form an interval in sort order, and these intervals are either
nested or disjoint. A single sorted sweep therefore finds all matches: each interval is pushed onto
a stack at its start and popped at its end, and each key matches the current contents of the stack.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_SHARDS = 50_000
_SAMPLE_PER_SHARD = 10
_MAX_BOUND_BYTES = 256
# Sentinel bytes that never occur in UTF-8. They terminate a key and a prefix's key range.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"


def join_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `points` with a `stack` array of the values of all matching prefixes, shortest first.

    `points` has a string `key` and a `row` column that distinguishes duplicate keys. `prefixes` has
    a unique string `key` and a `value`. Keys and values must not be null.

    Neither side is broadcast. Both are range-partitioned into evenly sized shards that are swept in
    parallel, and each interval is replicated to every shard it overlaps. Keys are salted by `row`,
    so a hot key is spread across many shards.
    """
    key = F.col("key").cast("binary")
    salted_key = F.concat(key, F.lit(_END_OF_KEY), F.unhex(F.hex(F.xxhash64("row"))))
    probes = points.select(
        salted_key.alias("at"), F.struct("*").dropFields("key").alias("point")
    )
    intervals = prefixes.select(
        key.alias("at"), F.concat(key, F.lit(_END_OF_INTERVAL)).alias("until"), "value"
    )
    bounds = _compute_range_bounds(probes.select("at").union(intervals.select("at")))

    push_event, pop_event = (
        F.struct(F.col(endpoint).alias("at"), F.lit(step).alias("step"))
        for endpoint, step in (("at", 1), ("until", -1))
    )
    shards = F.explode(
        F.sequence(_shard_index("at", bounds), _shard_index("until", bounds))
    )
    events = intervals.withColumn("shard", shards)
    events = events.select("shard", "value", F.inline(F.array(push_event, pop_event)))
    probes = probes.withColumns({"shard": _shard_index("at", bounds), "step": F.lit(0)})

    window = (
        Window.partitionBy("shard")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(window).cast("int")
    (max_height,) = events.select(height.alias("height")).agg(F.max("height")).first()

    def last_pushed_value(level: int) -> Column:
        is_push = (F.col("step") == 1) & (F.col("height") == level)
        return F.last(F.when(is_push, F.col("value")), ignorenulls=True).over(window)

    stack_values = F.array(*map(last_pushed_value, range(1, (max_height or 1) + 1)))
    return (
        events.unionByName(probes, allowMissingColumns=True)
        .withColumn("height", height)
        .withColumn("stack", F.slice(stack_values, 1, F.col("height")))
        .where("step = 0")
        .select("point.*", "stack")
    )


def _compute_range_bounds(df: DataFrame) -> list[bytes]:
    """Sample sorted boundary keys that split the rows into a few ranges per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(4 * num_partitions, _MAX_SHARDS) * _SAMPLE_PER_SHARD
    sample = df.where(F.pmod(F.xxhash64("at"), df.count() // sample_size + 2) == 0)
    keys = sorted(
        key
        for (key,) in sample.select(F.substring("at", 1, _MAX_BOUND_BYTES)).collect()
    )
    return keys[_SAMPLE_PER_SHARD::_SAMPLE_PER_SHARD]


def _shard_index(key_col: str, bounds: Sequence[bytes]) -> Column:
    """Count the bounds less than or equal to the key, using binary search."""
    literals = ", ".join(f"X'{bound.hex()}'" for bound in bounds)
    bounds_array = F.expr(f"array({literals})").cast("array<binary>")
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(bounds_array, index + step - 1) <= F.col(key_col)
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
