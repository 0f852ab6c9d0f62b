"""Exact counts and lookups for high-cardinality keys: words or tuples of 64-bit integers.

One row per key would make the shuffle several times larger than the corpus. Keys are therefore
shuffled as compressed packets, one per shard, in which a sender lists each of its keys once.
Responses refer to a key by its index among the sender's keys and omit keys that were not found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import lengths_to_offsets, append_columns
from termloom.llm.documents import save
from termloom.llm.key_kinds import Keys, KeyKind, NumberKeys
from termloom.llm.packets import pack_parts, unpack_parts
from termloom.storage import Folder

# `first` is the index of a packet's first key among all keys sent in the same batch.
_PACKET_SCHEMA = "shard long, first long, packet binary, letters binary"
REQUEST_SCHEMA = f"{_PACKET_SCHEMA}, asker long"
_RESPONSE_SCHEMA = "asker long, packet binary"
MISSING_ID = -1

_TABLE_BYTES_PER_SEND = 16 << 20


def count_frequent_keys(
    df: DataFrame,
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    least: int,
    shards: int,
    fan_out: int = 2048,
    names: Sequence[str] = ("key",),
) -> DataFrame:
    """Return the key columns `names` and `count` for keys seen at least `least` times in `df`.

    `extract_keys` must yield arrays with one row per key column in `names`.

    A task writes to at most `fan_out` shards, and later passes split those into finer shards.
    In every pass, each task holds about 1/`shards` of the keys. Counts are pre-aggregated before
    each pass, so frequent keys do not cause skew.
    """
    kind = NumberKeys(names)
    current_shards = min(shards, fan_out)

    def count_partition(batches):
        for keys in extract_keys(batches):
            distinct_keys, counts = kind.counted(
                np.atleast_2d(keys).astype(np.int64, copy=False)
            )
            yield _scatter(kind, distinct_keys, min(shards, fan_out), counts)

    def filter_frequent(shard_packets: pa.Table) -> pa.Table:
        keys, counts, *_ = _gather(kind, shard_packets)
        indices = np.flatnonzero(counts >= least)
        return pa.table(kind.columns(keys, indices) | {"count": counts[indices]})

    packets = df.mapInArrow(count_partition, _PACKET_SCHEMA)
    while current_shards < shards:
        salt = F.pmod(
            F.spark_partition_id(), F.lit(-(-shards // current_shards))
        ).alias("lane")
        current_shards = min(shards, current_shards * fan_out)
        grouped = packets.select("*", salt).groupBy("shard", "lane")
        packets = grouped.applyInArrow(
            _make_shard_splitter(kind, current_shards), _PACKET_SCHEMA
        )
    return packets.groupBy("shard").applyInArrow(
        filter_frequent, f"{kind.schema}, count long"
    )


def build_requests(
    kind: KeyKind, keys: Keys, shards: int, requester_id: pa.Scalar, *counts
) -> pa.RecordBatch:
    """Build request packets (`REQUEST_SCHEMA`) for the distinct `keys`.

    Pass `counts` for `assign_key_ids`; omit them for `lookup_keys`.
    """
    packets = _scatter(kind, keys, shards, *counts)
    return append_columns(packets, asker=pa.repeat(requester_id, len(packets)))


def assign_key_ids(
    kind: KeyKind,
    requests: DataFrame,
    least: int,
    shards: int,
    work_dir: Folder,
    keep_rare: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Count the keys in `requests` and assign an `id` to those seen at least `least` times.

    A single shuffle produces two tables, stored in `work_dir`: the frequent keys with `count` and
    `id`, and the responses that return the ids to each requester. With `keep_rare`, the first
    table also includes the remaining keys, with `MISSING_ID` as their id.
    """

    def assign_shard_ids(packets: pa.Table) -> pa.Table:
        keys, counts, codes, offsets = _gather(kind, packets)
        ranks = np.where(counts >= least, np.cumsum(counts >= least) - 1, MISSING_ID)
        ids = np.arange(ranks.max() + 1) * shards + packets["shard"][0].as_py()
        indices = np.flatnonzero((ranks != MISSING_ID) | keep_rare)
        value_columns = {
            "count": counts[indices],
            "id": np.append(ids, MISSING_ID)[ranks[indices]],
        }
        tables = [
            _build_responses(packets, offsets, ranks[codes], ids[None]),
            pa.table(kind.columns(keys, indices) | value_columns),
        ]
        return pa.concat_tables(tables, promote_options="default")

    schema = f"{_RESPONSE_SCHEMA}, {kind.schema}, count long, id long"
    combined_df = save(
        requests.groupBy("shard").applyInArrow(assign_shard_ids, schema), work_dir
    )
    keys_df = combined_df.where("asker IS NULL").drop("asker", "packet")
    return keys_df, combined_df.where("asker IS NOT NULL").select("asker", "packet")


def lookup_keys(
    kind: KeyKind,
    requests: DataFrame,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    shards: int,
) -> DataFrame:
    """Return responses with the 64-bit `value_cols` of each requester's keys in `lookup_df`."""

    def shard_lookup_table(batches):
        for batch in _coalesce_batches(batches):
            values = (batch[name].to_numpy().view(np.int64) for name in value_cols)
            yield _scatter(kind, kind.keys_in(batch), shards, *values)

    def lookup_shard(request_packets: pa.Table, lookup_packets: pa.Table) -> pa.Table:
        keys, _, offsets = kind.unpacked(request_packets, 0)
        known_keys, known_values, _ = kind.unpacked(lookup_packets, len(value_cols))
        return _build_responses(
            request_packets, offsets, kind.places(keys, known_keys), known_values
        )

    sharded_df = lookup_df.select(*kind.names, *value_cols).mapInArrow(
        shard_lookup_table, _PACKET_SCHEMA
    )
    return (
        requests.groupBy("shard")
        .cogroup(sharded_df.groupBy("shard"))
        .applyInArrow(lookup_shard, _RESPONSE_SCHEMA)
    )


def decode_responses(
    kind: KeyKind, keys: Keys, responses: pa.Table, shards: int, defaults: Sequence[int]
) -> np.ndarray:
    """Decode the `responses` for `keys` into one row per value, with `defaults` for missing keys."""
    values = np.repeat(np.array(defaults, np.int64)[:, None], kind.size(keys), axis=1)
    (indices, *matched_rows), _ = unpack_parts(responses["packet"], 1 + len(defaults))
    indices = _partition_by_shard(kind, keys, shards)[0][indices]
    for row, matched_values in zip(values, matched_rows):
        row[indices] = matched_values
    return values


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they are large enough to fill a packet for each shard."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _TABLE_BYTES_PER_SEND:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _build_responses(
    packets: pa.Table, offsets: np.ndarray, match_indices: np.ndarray, values
) -> pa.Table:
    """Build a response per packet with matches: the matched keys' indices and their `values`."""
    hits = np.flatnonzero(match_indices != MISSING_ID)
    sizes = np.diff(np.searchsorted(hits, offsets))
    key_indices = hits + np.repeat(packets["first"].to_numpy() - offsets[:-1], sizes)
    payload = [key_indices, *values.take(match_indices[hits], axis=1)]
    responses = pack_parts(payload, lengths_to_offsets(sizes[sizes > 0]))
    return pa.table(
        {"asker": packets["asker"].to_numpy()[sizes > 0], "packet": responses}
    )


def _make_shard_splitter(kind: KeyKind, shards: int) -> Callable[[pa.Table], pa.Table]:
    def split_shard(packets: pa.Table) -> pa.Table:
        keys, counts, *_ = _gather(kind, packets)
        return pa.Table.from_batches([_scatter(kind, keys, shards, counts)])

    return split_shard


def _partition_by_shard(
    kind: KeyKind, keys: Keys, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` by shard, and the number of keys per shard.

    Each shard is a hash range, so finer shards nest within coarser ones.
    """
    shard_ids = kind.hashes(keys)
    shard_ids >>= 32
    shard_ids *= shards
    shard_ids >>= 32
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    return order, np.bincount(shard_ids.view(np.int64), minlength=shards)


def _scatter(
    kind: KeyKind, keys: Keys, shards: int, *values: np.ndarray
) -> pa.RecordBatch:
    """Serialize `keys` and their `values` into one packet per non-empty shard."""
    order, sizes = _partition_by_shard(kind, keys, shards)
    offsets = lengths_to_offsets(sizes[sizes > 0])
    packet_columns = kind.packed(keys, values, order, offsets)
    return pa.record_batch(
        {"shard": np.flatnonzero(sizes), "first": offsets[:-1], **packet_columns}
    )


def _gather(
    kind: KeyKind, packets: pa.Table
) -> tuple[Keys, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, total counts, each received key's code, and the packet offsets."""
    received_keys, [partial_counts], offsets = kind.unpacked(packets, 1)
    codes, keys = kind.encoded(received_keys)
    counts = np.zeros(kind.size(keys), np.int64)
    np.add.at(counts, codes, partial_counts)
    return keys, counts, codes, offsets
