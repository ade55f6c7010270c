"""Decompress delivered archives once so they can be parsed in parallel.

Spark would decompress and parse a gzip file in a single task on every pass, and a corrupt archive either fails the
scan or is silently truncated. Here each archive is streamed through the decompressor once, into a table of small,
line-aligned blocks. No task holds a whole archive in memory, compressed or not, and corruption is detected before any
of its lines are used.
"""

from __future__ import annotations

import io
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from spendloom.sources.scratch import ScratchSpace

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Magic bytes of gzip, bzip2 and Zstandard files.
CODECS = {b"\x1f\x8b\x08": "gzip", b"BZh": "bz2", b"\x28\xb5\x2f": "zstd"}
SIGNATURE_BYTES = 3

# Spark reads thousands of Parquet rows at a time, so a block must be small.
_BLOCK_BYTES = 2**14
_BLOCKS_PER_BATCH = 256
_BLOCK_SCHEMA = pa.schema(
    {"alias": pa.string(), "block_start": pa.int64(), "block": pa.binary()}
)


class Archive(NamedTuple):
    codec: str
    size_bytes: int


def decompress_archives(
    compressed: DataFrame, archives: Mapping[str, Archive], scratch: ScratchSpace
) -> tuple[DataFrame, set[str]]:
    """Decompress a page of ``archives`` and return their text lines and the aliases of any corrupt archives.

    ``compressed`` holds the raw archive bytes as split by Spark's text source. Both it and the result have the columns
    ``alias``, ``block_start`` and ``line``, with the lines of each block in order. A corrupt archive's output is
    truncated at the point of corruption.
    """
    pieces = compressed.selectExpr(
        "*", "binary(line) AS piece", "monotonically_increasing_id() AS place"
    ).drop("line")
    sorted_pieces = pieces.repartition("alias").sortWithinPartitions(
        "alias", "block_start", "place"
    )
    decompress = partial(_decompress_batches, archives=archives)
    schema = "alias string, block_start bigint, block binary"
    blocks = scratch.materialize(
        sorted_pieces.select("alias", "piece").mapInArrow(decompress, schema)
    )
    corrupt = {
        row.alias
        for row in blocks.filter("block_start IS NULL").select("alias").collect()
    }
    return (
        blocks.selectExpr(
            "alias", "block_start", "explode(split(string(block), chr(10))) AS line"
        ),
        corrupt,
    )


class _ReassembledFile(io.RawIOBase):
    """A byte stream over a file that was split on newlines. The file size determines if it has a trailing newline."""

    def __init__(self, pieces: Iterator[bytes], size: int) -> None:
        self._pieces = pieces
        self._unread = size
        self._ahead = bytearray()

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        while (
            len(self._ahead) < size and (piece := next(self._pieces, None)) is not None
        ):
            self._ahead += piece + b"\n"
        data = bytes(self._ahead[: min(size, self._unread)])
        del self._ahead[: len(data)]
        self._unread -= len(data)
        return data


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], archives: Mapping[str, Archive]
) -> Iterator[pa.RecordBatch]:
    pieces = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    blocks = (
        (alias, *block)
        for alias, archive_pieces in groupby(pieces, itemgetter(0))
        for block in _decompress_blocks(
            archives[alias], map(itemgetter(1), archive_pieces)
        )
    )
    for rows in batched(blocks, _BLOCKS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=_BLOCK_SCHEMA)


def _decompress_blocks(
    archive: Archive, pieces: Iterator[bytes]
) -> Iterator[tuple[int, bytes] | tuple[None, None]]:
    """Each block's offset in the text, and its lines. A pair of nulls ends a broken archive."""
    offset = 0
    compressed = pa.PythonFile(_ReassembledFile(pieces, archive.size_bytes), "r")
    try:
        with io.BufferedReader(
            pa.CompressedInputStream(compressed, archive.codec)
        ) as reader:
            while block := reader.read(_BLOCK_BYTES) + reader.readline():
                yield offset, block.removeprefix(
                    b"" if offset else BOM_UTF8
                ).removesuffix(b"\n")
                offset += len(block)
    except OSError:
        yield None, None
