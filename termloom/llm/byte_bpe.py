"""Byte-level BPE with tiktoken and a local rank file.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, the layout
that training data loaders memory-map. Read it with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import split_into_slabs
from termloom.llm.documents import text_bytes
from termloom.llm.vocabulary_files import ID_TYPE, broadcast_file


@dataclass(frozen=True)
class PreTokenizerConfig:
    """Settings for splitting text before BPE merges are applied.

    Each match of `pattern` is encoded independently. Long texts are first split into chunks of
    about `chunk_chars` at matches of `safe_boundary`, which must only match where `pattern` ends
    a match regardless of what follows. For the default GPT-2 pattern, these positions are the
    start of whitespace, and punctuation after a letter or digit.
    """

    pattern: str = (
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    )
    safe_boundary: str = r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@、。，])"
    chunk_chars: int = 1 << 15

    def chunks(self, text: str) -> Iterator[str]:
        """Split `text` into chunks whose concatenated token ids equal those of the full text."""
        boundary_regex = re.compile(self.safe_boundary)
        start = 0
        while match := boundary_regex.search(text, start + self.chunk_chars):
            yield text[start : match.start()]
            start = match.start()
        yield text[start:]


def encode(
    docs: DataFrame, rank_file: str, config: PreTokenizerConfig = PreTokenizerConfig()
) -> DataFrame:
    """Tokenize `text`, adding `ids` and `n_tokens`. Special tokens are encoded as ordinary text.

    Returns one row per input row, including duplicates, so empty input gives an empty result. Null
    and empty texts have no ids, and long texts are not truncated. Other columns are preserved,
    including nulls, unless an output has the same name.
    """
    ranks_broadcast = broadcast_file(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _load_encoding(ranks_broadcast.value, config)
        for contents in _iter_slabs(batches):
            texts = (content.as_py().decode(errors="replace") for content in contents)
            yield pa.array(
                (b"".join(_ids(encoding, config, t)) for t in texts), pa.binary()
            )

    encoded = docs.withColumn("ids", encode_udf(text_bytes()))
    return encoded.withColumn(
        "n_tokens", (F.length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode `ids` into raw bytes in `decoded`, which may end with a partial character.

    Null ids decode to null. An id missing from the rank file raises an error.
    """
    ranks_broadcast = broadcast_file(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _load_encoding(ranks_broadcast.value, PreTokenizerConfig())

        def decode_ids(ids: pa.BinaryScalar) -> bytes | None:
            if not ids.is_valid:
                return None
            return encoding.decode_bytes(np.frombuffer(ids.as_py(), ID_TYPE).tolist())

        for batch in _iter_slabs(batches):
            yield pa.array(map(decode_ids, batch), pa.binary())

    return df.withColumn("decoded", decode_udf("ids"))


def _iter_slabs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slabs so that neither Python nor the JVM holds a full batch of results."""
    return (
        slab["content"]
        for slab in split_into_slabs(pa.record_batch({"content": b}) for b in batches)
    )


def _load_encoding(
    rank_file_bytes: bytes, config: PreTokenizerConfig
) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file_bytes.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "local", pat_str=config.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _ids(
    encoding: tiktoken.Encoding, config: PreTokenizerConfig, text: str
) -> Iterator[np.ndarray]:
    for chunk in config.chunks(text):
        if len(chunk) <= 8 * config.chunk_chars:
            yield np.array(encoding.encode_ordinary(chunk), ID_TYPE)
        else:
            # A chunk this long with no safe boundary can overflow tiktoken's regex stack.
            for match in regex.finditer(config.pattern, chunk):
                yield np.array(encoding._encode_single_piece(match.group()), ID_TYPE)
