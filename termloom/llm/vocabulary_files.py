"""Read a tokenizer file once on the driver and broadcast it to the executors."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a local file, which only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
