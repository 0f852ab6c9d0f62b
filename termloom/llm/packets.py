"""Compressed integer packets that batch many keys or responses into one shuffle row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from termloom.llm.arrays import lengths_to_offsets


def pack(values: np.ndarray) -> bytes:
    """Compress rows of integers by byte plane. Small values, from -1 upward, compress best."""
    values = np.atleast_2d(values)
    return _compress(values, np.array([0, values.shape[1]]))[0]


def unpack(packet: bytes, n_rows: int) -> np.ndarray:
    """Decompress a packet created by `pack`."""
    return _decompress([packet], n_rows)[0]


def pack_parts(values: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Compress the columns between consecutive `offsets` into one packet each.

    The first row is delta-encoded, so packets are smallest when it is in ascending order.
    """
    deltas = np.diff(values[0], prepend=0)
    deltas[offsets[:-1]] = values[0][offsets[:-1]]
    return pa.array(_compress([deltas, *values[1:]], offsets), pa.binary())


def unpack_parts(
    packets: pa.ChunkedArray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packets from any number of `pack_parts` calls into values and packet offsets."""
    values, offsets = _decompress(packets.to_pylist(), n_rows)
    for start, end in pairwise(offsets.tolist()):
        deltas = values[0, start:end]
        deltas.cumsum(out=deltas)
    return values, offsets


def _compress(rows: Sequence[np.ndarray], offsets: np.ndarray) -> list[bytes]:
    """Build packets with a header of each row's byte width. Higher byte planes are omitted."""
    widths, planes = bytearray(), []
    for row in rows:
        row = np.add(row, 1, dtype=np.int64).astype("<i8", copy=False)
        widths.append((int(row.view("<u8").max(initial=1)).bit_length() + 7) // 8)
        planes.extend(row.view(np.uint8)[plane::8] for plane in range(widths[-1]))
    header, planes, compressor = (
        bytes(widths),
        np.stack(planes),
        zstandard.ZstdCompressor(1),
    )
    payloads = (
        planes[:, start:end].tobytes() for start, end in pairwise(offsets.tolist())
    )
    return [header + compressor.compress(payload) for payload in payloads]


def _decompress(packets: list[bytes], n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = [
        zstandard.frame_content_size(packet[n_rows:]) // sum(packet[:n_rows])
        for packet in packets
    ]
    widths = [
        max((packet[row] for packet in packets), default=0) for row in range(n_rows)
    ]
    offsets = lengths_to_offsets(np.array(sizes, np.int64))
    decompressor = zstandard.ZstdDecompressor()
    layout = [
        (row, plane) for row, width in enumerate(widths) for plane in range(width)
    ]

    @cache
    def get_plane_indices(header: bytes) -> np.ndarray:
        return np.flatnonzero([plane < header[row] for row, plane in layout])

    planes = np.zeros((len(layout), offsets[-1]), np.uint8)
    for packet, (start, end) in zip(packets, pairwise(offsets.tolist())):
        plane_indices = get_plane_indices(packet[:n_rows])
        data = decompressor.decompress(packet[n_rows:])
        planes[plane_indices, start:end] = np.frombuffer(data, np.uint8).reshape(
            len(plane_indices), end - start
        )
    values = np.zeros((n_rows, offsets[-1]), "<i8")
    for (row, plane), plane_bytes in zip(layout, planes):
        values[row].view(np.uint8)[plane::8] = plane_bytes
    values -= 1
    return values, offsets
