"""Deterministic hash sharding of mappings into files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.standard import FILE_SUFFIX


def shard_hash(label: Column | str, object_id: Column | str) -> Column:
    """Hash a mapping's tab-joined label and object ID for sharding.

    The hash is the first 8 bytes of the SHA-1 digest, read as an unsigned little-endian integer.
    Unlike Spark's built-in hashes, any consumer can recompute it to find a mapping's file.
    """
    digest = F.sha1(F.concat_ws("\t", label, object_id))
    big_endian_hex = F.regexp_replace(
        digest, "^" + "(..)" * 8 + ".*", "$8$7$6$5$4$3$2$1"
    )
    return F.conv(big_endian_hex, 16, 10).cast("decimal(20,0)")


def shard_index(hash_value: Column | str, shard_count: Column | str) -> Column:
    """Return the zero-based shard index for a `shard_hash` value."""
    return F.pmod(hash_value, shard_count).cast("int")


def set_path(source_name: Column | str, bucket: Column) -> Column:
    """Return `NAME/NAME-NN.sssom.tsv` for a shard, or `NAME.sssom.tsv` if `bucket` is null."""
    shard_suffix = F.concat(
        F.lit("/"), source_name, F.format_string("-%02d", bucket + 1)
    )
    return F.concat(
        source_name,
        F.when(bucket.isNull(), "").otherwise(shard_suffix),
        F.lit(FILE_SUFFIX),
    )
