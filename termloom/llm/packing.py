"""Pack document pieces into training sequences.

Only the length histogram is collected to the driver for planning (see `packing_plan`). The pieces
of each length are then ranked across the cluster, and a piece's rank determines its slot in the
plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.documents import save, unwrap_rows
from termloom.llm.packing_plan import PackingPattern, plan_packing
from termloom.operators.ordering import assign_range_blocks, with_row_numbers
from termloom.runtime import collect_bounded, parameter_table

_SLOT_SCHEMA = (
    "size long, first_rank long, last_rank long, "
    "first_sequence long, copies long, first_offset long"
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, whose `length` must be from 1 to `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own
    slot, including duplicates. A null or out-of-range length raises a `ValueError`. Pieces of
    equal length are interchangeable in the plan. Other columns are preserved, including nulls,
    unless they share a name with an output column. Empty input returns no rows.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_df = save(pieces.select(length, row_id, F.struct("*").alias("row")))
    histogram = dict(
        collect_bounded(indexed_df.groupBy("length").count(), capacity, "lengths")
    )
    slots = parameter_table(
        pieces.sparkSession,
        _iter_slots(plan_packing(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    blocks = assign_range_blocks(
        indexed_df.select("length", "serial"), ["length", "serial"]
    )
    ranked_df = with_row_numbers(blocks, ["length"], ["serial"], "rank")
    assignments = ranked_df.join(
        slots, F.expr("length = size AND rank BETWEEN first_rank AND last_rank")
    ).selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    packed_df = indexed_df.join(assignments.hint("shuffle_hash"), "serial")
    return unwrap_rows(
        packed_df, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids` and their `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row per length in each pattern, with the rank range assigned to it."""
    assigned_counts, sequence_id = Counter(), 0
    for contents, count in plan:
        offset = 0
        for length, copies in contents:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += count * copies
            yield length, first_rank, assigned_counts[
                length
            ], sequence_id, copies, offset
            offset += length * copies
        sequence_id += count
