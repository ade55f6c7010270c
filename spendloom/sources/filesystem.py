"""Lightweight metadata operations on any path Spark can access, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import string
import struct
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache
from importlib import resources
from itertools import batched, chain
from urllib.parse import quote

from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import DataFrameReader, SparkSession

from spendloom.functions.sql import EPOCH
from spendloom.session import MAX_CONCURRENT_ACTIONS, map_concurrently

_LOOKUPS_PER_THREAD = 256
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matches_listing(
    status: tuple[int, datetime] | None, size: int, modified_at: datetime
) -> bool:
    """Check a file's status against its listing entry. Some object stores truncate status timestamps to seconds."""
    return status in ((size, modified_at), (size, modified_at.replace(microsecond=0)))


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration Spark's readers use: cluster settings and credentials with session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def multi_path_reader(spark: SparkSession) -> DataFrameReader:
    """Return ``spark.read`` tuned for many paths, where Spark would otherwise run one listing task per path.

    There is no per-read option for this, so the session's listing parallelism is set to one task per core if unset.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            max(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_ACTIONS),
        )
    return spark.read


@cache
def java_class(gateway: JavaGateway, name: str) -> JavaObject:
    """Compile and load a bundled Java class with Spark's Janino compiler, so there is no JAR to build or deploy."""
    compiler = getattr(gateway.jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        resources.files(__package__)
        .joinpath(f"{name}.java")
        .read_text(encoding="utf-8")
    )
    return compiler.getClassLoader().loadClass(name)


@cache
def _create_file_calls(gateway: JavaGateway) -> JavaObject:
    return java_class(gateway, "FileCalls").newInstance()


class Folder:
    """A local, HDFS or object store folder, accessed with the session's settings. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self.spark = spark
        self._files = root_path.getFileSystem(get_hadoop_conf(spark))
        self.path: str = self._files.makeQualified(root_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        return quote(
            self._child("").toUri().toString().rstrip("/"), safe=string.punctuation
        )

    def unmounted(self) -> Folder:
        """Return this folder with any ``viewfs`` mount resolved. The folder must exist."""
        return Folder(self.spark, self._files.resolvePath(self._child("")).toString())

    def create(self) -> Folder:
        self._files.mkdirs(self._child(""))
        return self

    def matching(self, glob: str, cutoff: datetime | None = None) -> list[str]:
        """List names matching ``glob`` in ascending order, optionally excluding those modified after ``cutoff``."""
        statuses = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{glob}")
            )
            or []
        )
        if cutoff:
            statuses = [
                status
                for status in statuses
                if status.getModificationTime() <= 1000 * cutoff.timestamp()
            ]
        return [
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        ]

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self._files.exists(path := self._child(name)):
            return None
        stream = self._without_checksums.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, name: str, count: int) -> bytes:
        stream = self._without_checksums.open(self._child(name))
        try:
            return bytes(stream.readNBytes(count))
        finally:
            stream.close()

    def status(self, name: str) -> tuple[int, datetime] | None:
        """Return a file's size and modification time, or None if it does not exist."""
        return self.statuses([name])[0]

    def statuses(self, names: Sequence[str]) -> list[tuple[int, datetime] | None]:
        """Return the ``status`` of each file, using one JVM call per batch."""
        file_calls = _create_file_calls(self._gateway)

        def stat_batch(batch: Sequence[str]) -> list[tuple[int, datetime] | None]:
            stats = struct.iter_unpack(
                ">qq",
                file_calls.statuses(
                    self._files, self.path, " ".join(map(quote, batch))
                ),
            )
            return [
                None if size < 0 else (size, EPOCH + timedelta(milliseconds=mtime))
                for size, mtime in stats
            ]

        return list(
            chain.from_iterable(
                map_concurrently(
                    self.spark, stat_batch, batched(names, _LOOKUPS_PER_THREAD)
                )
            )
        )

    def move(self, name: str, new_name: str) -> bool:
        """Rename a file unless the destination exists. Return whether it was moved."""
        # Bypass checksums for names with a colon, which is not allowed in a local checksum file name.
        fs = self._without_checksums if ":" in name else self._files
        return _create_file_calls(self._gateway).move(fs, self / name, self / new_name)

    def replace_text(self, name: str, text: str) -> None:
        """Atomically create or replace a small file by writing a temporary file and renaming it."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._without_checksums.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._without_checksums.rename(temp_path, target):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            context_cls.getFileContext(target.toUri(), self._files.getConf()).rename(
                temp_path, target, options
            )

    @property
    def _without_checksums(self) -> JavaObject:
        """The file system without local checksum sidecars, which cannot be renamed atomically with their data files."""
        return (
            self._files.getRawFileSystem()
            if self.path.startswith("file:")
            else self._files
        )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/spendloom-{uuid.uuid4().hex}")
        self._own = self._hadoop_path(self.create().path)
        self._files.deleteOnExit(self._own)

    def remove(self) -> None:
        self._files.delete(self._own, True)
        self._files.cancelDeleteOnExit(self._own)
