"""Skew-resistant equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from termloom.runtime import materialize, shuffle_partitions, get_tuning_value

# Maximum number of keys to tile, heaviest first, which bounds the size of the broadcast tile counts.
# Any remaining key accounts for under 1/10,000 of the work and is joined without salting.
MAX_TILED_KEYS = 10_000

# Expected number of sampled rows for a key that fills one task, used to detect hot keys.
_SAMPLE_PER_TASK = 100
_ROW_OVERHEAD_BYTES = 32
# Number of bits each key sets in its Bloom filter word. Six hash bits select each position.
_BITS_PER_KEY = 4


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


class LookupTable:
    """A materialized table with few rows per key, sized once and joined to larger tables.

    It is broadcast if it fits in `termloom.broadcastBytes`. Otherwise a shuffle join is used, and
    hot keys on the larger side are salted across as many tasks as they need.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.n_rows, n_bytes = rows.select(
            F.count("*"), F.sum(_estimate_row_bytes(rows))
        ).first()
        self.is_small = (n_bytes or 0) <= get_tuning_value(
            rows.sparkSession, "termloom.broadcastBytes"
        )

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Materialize `table` and wrap it in a `LookupTable`."""
        return cls(materialize(table))

    def join(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this table; `how` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(on), how)
        return _tiled_join(facts, self.rows, on, how, _estimate_salt_counts(facts, on))


def lookup_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `table` and join it to `facts` as a `LookupTable`."""
    return LookupTable.of(table).join(facts, on, how)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the `rows` whose key is in `keys_df`, plus false positives, without shuffling `rows`.

    The keys are hashed into a Bloom filter, a table of 64-bit words that fits in
    `termloom.broadcastBytes` regardless of the key count. More keys mean more false positives.
    """
    n_bytes = get_tuning_value(rows.sparkSession, "termloom.broadcastBytes")
    n_words = max(1, n_bytes // (_ROW_OVERHEAD_BYTES + 16))
    word_index = F.shiftrightunsigned("_key", 6 * _BITS_PER_KEY) % n_words
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_key, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(" | ".join(bit_exprs))

    key_hash = F.xxhash64(*on).alias("_key")
    bloom_filter = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return (
        rows.select("*", key_hash)
        .join(F.broadcast(bloom_filter), might_contain)
        .drop("_key", "_word", "_bits")
    )


def convert_distinct(
    rows: DataFrame,
    columns: Sequence[str],
    convert: Callable[[Column], Column],
    needs_conversion: Callable[[Column], Column],
) -> DataFrame:
    """Convert the values in `columns` that match `needs_conversion`, once per distinct value.

    Only those distinct values go through `convert`, so `rows` never passes through a Python worker.
    """
    values = rows.select(F.explode(F.array(*columns)).alias("_value"))
    distinct_values = values.where(needs_conversion(F.col("_value"))).distinct()
    conversions = LookupTable.of(
        distinct_values.withColumn("_converted", convert(F.col("_value")))
    )
    for name in columns:
        joined = conversions.join(
            rows.withColumn("_value", F.col(name)), ["_value"], "left"
        )
        rows = joined.withColumn(name, F.coalesce("_converted", name)).select(
            rows.columns
        )
    return rows


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, splitting skewed keys into tiles by salting both sides.

    Pass `key_counts` to reuse a precomputed `count_rows_per_key(left, right, on)`.
    """
    rows_per_task = get_tuning_value(left.sparkSession, "termloom.rowsPerTask")
    tile_size = math.isqrt(rows_per_task)
    key_counts = (
        count_rows_per_key(left, right, on) if key_counts is None else key_counts
    )
    n_left = F.greatest("n_left", F.lit(1))
    n_right = F.greatest("n_right", F.lit(1))
    tile_counts = key_counts.where(
        n_left.cast("double") * n_right > rows_per_task
    ).select(
        F.xxhash64(*on).alias("_key"),
        F.ceil(n_left / tile_size).alias("_left_tiles"),
        F.ceil(n_right / tile_size).alias("_right_tiles"),
    )
    return _tiled_join(left, right, on, "inner", tile_counts)


def pairs_within(rows: DataFrame, group_column: str, item_column: str) -> DataFrame:
    """Return every pair of each group's distinct items once, as `a` and `b` with `a` < `b`.

    Use this when the pairs themselves are the result. Large groups are split into chunks, and
    a task expands one chunk or a pair of chunks.
    """
    chunk_size = math.isqrt(get_tuning_value(rows.sparkSession, "termloom.rowsPerTask"))
    chunk_counts = rows.groupBy(group_column).agg(
        F.ceil(F.count("*") / chunk_size).alias("_chunks")
    )
    chunks = (
        lookup_join(rows, chunk_counts.where("_chunks > 1"), [group_column], "left")
        .groupBy(
            group_column, F.pmod(F.xxhash64(item_column), "_chunks").alias("_chunk")
        )
        .agg(F.sort_array(F.collect_list(item_column)).alias("_items"))
    )
    chunks = materialize(chunks.where("size(_items) > 1 OR _chunk IS NOT NULL"))
    within_chunk_pairs = chunks.selectExpr(
        group_column, "_items", "posexplode(_items) AS (_at, a)"
    ).selectExpr(
        group_column, "a", "explode(slice(_items, _at + 2, size(_items))) AS b"
    )
    large_group_chunks = chunks.where("_chunk IS NOT NULL")
    later_chunks = large_group_chunks.where("_chunk > 0").selectExpr(
        group_column, "_items AS _others", "explode(sequence(0, _chunk - 1)) AS _chunk"
    )
    cross_chunk_pairs = (
        large_group_chunks.join(later_chunks, [group_column, "_chunk"])
        .repartition(shuffle_partitions(rows.sparkSession))
        .selectExpr(group_column, "_others", "explode(_items) AS _one")
        .selectExpr(group_column, "_one", "explode(_others) AS _other")
        .selectExpr(group_column, "least(_one, _other)", "greatest(_one, _other)")
    )
    return within_chunk_pairs.union(cross_chunk_pairs)


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count the rows per join key on each side, as `n_left` and `n_right`."""
    combined = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    return combined.groupBy(*on).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )


def _estimate_salt_counts(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate salt counts for keys too large for one task. Sampling affects only the plan."""
    rows_per_task = get_tuning_value(facts.sparkSession, "termloom.rowsPerTask")
    sample_rate = min(1.0, _SAMPLE_PER_TASK / rows_per_task)
    return (
        facts.select(F.xxhash64(*on).alias("_key"))
        .sample(sample_rate, seed=0)
        .groupBy("_key")
        .agg(F.ceil(F.count("*") / (sample_rate * rows_per_task)).alias("_left_tiles"))
        .where(F.col("_left_tiles") > 1)
        .withColumn("_right_tiles", F.lit(1).cast("long"))
    )


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    tile_counts: DataFrame,
) -> DataFrame:
    """Run a salted shuffle join: each row gets one salt and is replicated for the other side's."""
    n_tiles = F.col("_left_tiles").cast("double") * F.col("_right_tiles")
    tile_counts = materialize(tile_counts.orderBy(n_tiles.desc()).limit(MAX_TILED_KEYS))
    if tile_counts.isEmpty():
        return left.join(right.hint("merge"), list(on), how)

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        # The partition ID also spreads exact duplicates, and is stable across task retries.
        salt = F.xxhash64(*hashable_columns, F.spark_partition_id())
        tiled = rows.join(
            F.broadcast(tile_counts), F.xxhash64(*on) == F.col("_key"), "left"
        )
        return tiled.fillna(1, ["_left_tiles", "_right_tiles"]).select(
            *rows.columns,
            F.pmod(salt, f"{side}_tiles").alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                other_side
            ),
        )

    salted_right = salt_and_replicate(right, "_right", "_left").hint("merge")
    joined = salt_and_replicate(left, "_left", "_right").join(
        salted_right, [*on, "_left", "_right"], how
    )
    return joined.drop("_left", "_right")
