"""Read files whose names Spark's text source mishandles by giving them numeric aliases.

Spark skips hidden files, cannot open local files with a colon in the name, and fails the whole scan if a compression
extension does not match the content. Such files are read through a ``viewfs`` mount, at a path ending in a number:

    viewfs://spendloom-aliases/<scheme>/@<authority>/<percent-encoded path>/<alias>

Spark reads the files in splits using the session's configuration, and compression is detected from their content.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame

from spendloom.model import DELIVERY_COLUMNS, Table
from spendloom.session import map_in_batches
from spendloom.sources.archives import (
    CODECS,
    SIGNATURE_BYTES,
    Archive,
    decompress_archives,
)
from spendloom.sources.filesystem import Folder, multi_path_reader
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.scratch import ScratchSpace

_ARCHIVE_SUFFIX = r"(?i)\.(gz|gzip|bz2|zstd?|deflate|lz4|snappy)\z"
HAS_SPECIAL_NAME = rf"(file_name RLIKE r'(^|/)[_.]|\._COPYING_(/|\z)|:' OR file_name RLIKE r'{_ARCHIVE_SUFFIX}')"

_MOUNT = "spendloom-aliases"
# Hadoop rebuilds the mount table for every file it opens, so a single regex link covers all files. It is set in the
# session config because a scan would lowercase it if it were passed as a reader option.
_MOUNT_LINK = (
    f"fs.viewfs.mounttable.{_MOUNT}.linkRegex.^/([^/]+)/@([^/]*)/([^/]+)/[0-9]+$",
    "$1://$2/$3",
)
_MOUNT_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_INSPECTED_FILES = Table(
    "odd_files",
    {**DELIVERY_COLUMNS, "alias": "string", "reason": "string"},
    key=("file_name",),
)


def read_special_files(
    root: Folder, deliveries: Sequence[dict], scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return a page of deliveries, with a ``reason`` for each unreadable one, and the text lines of the readable ones.

    Each delivery is read from its ``moved_to`` path if set, otherwise from its ``file_name``.
    """
    files = _add_mount_metadata(root, deliveries)
    reasons = {
        file["alias"]: "upload in progress"
        for file in files
        if file["file_name"].endswith("._COPYING_")
    }
    uploaded_files = [file for file in files if file["alias"] not in reasons]
    lines_df = _scan(root, [file for file in uploaded_files if not file["codec"]])
    if compressed_files := [file for file in uploaded_files if file["codec"]]:
        archives = {
            file["alias"]: Archive(file["codec"], file["size_bytes"])
            for file in compressed_files
        }
        decompressed_df, corrupt_aliases = decompress_archives(
            _scan(root, compressed_files), archives, scratch
        )
        lines_df, reasons = lines_df.union(decompressed_df), reasons | dict.fromkeys(
            corrupt_aliases, "broken archive"
        )
    files_df = create_local_df(
        root.spark,
        _INSPECTED_FILES,
        ({**file, "reason": reasons.get(file["alias"])} for file in files),
    )
    # Broadcast the file metadata: one page is small, and the join must preserve line order within each block.
    joined_df = lines_df.join(
        files_df.filter("reason IS NULL").hint("broadcast"), "alias"
    )
    return files_df.drop("alias"), joined_df.select(
        "file_name", "arrived_at", "block_start", "line"
    )


def _add_mount_metadata(root: Folder, deliveries: Sequence[dict]) -> list[dict]:
    """Add an ``alias``, a mount ``path`` and, for compressed files, a ``codec`` to each delivery."""

    @cache
    def resolve_folder(subfolder: str) -> Folder:
        return Folder(root.spark, root / subfolder).unmounted()

    def add_metadata(alias: int, file: dict) -> dict:
        subfolder, name = posixpath.split(file.get("moved_to") or file["file_name"])
        parent = resolve_folder(subfolder)
        codec = CODECS.get(parent.first_bytes(name, SIGNATURE_BYTES))
        return {
            **file,
            "alias": str(alias),
            "path": _build_mount_path(parent / name, alias),
            "codec": codec,
        }

    return map_in_batches(
        root.spark,
        lambda indexed_file: add_metadata(*indexed_file),
        list(enumerate(deliveries)),
    )


def _build_mount_path(uri: str, alias: int) -> str:
    scheme, authority, path = re.fullmatch(
        "(?s)([^:]+):(?://([^/]*))?/(.+)", uri
    ).groups("")
    return f"viewfs://{_MOUNT}/{scheme}/@{authority}/{quote(path, safe='')}/{alias}"


def _scan(root: Folder, files: Sequence[dict]) -> DataFrame:
    root.spark.conf.set(*_MOUNT_LINK)
    paths = [file["path"] for file in files]
    return (
        multi_path_reader(root.spark)
        .load(paths, "text", lineSep="\n", **_MOUNT_OPTIONS)
        .selectExpr(
            "_metadata.file_name AS alias",
            "_metadata.file_block_start AS block_start",
            "value AS line",
        )
    )
