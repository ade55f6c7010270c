"""Tests for compressed delivery files that span multiple splits, batches and blocks."""

from __future__ import annotations

import bz2
import gzip
from codecs import BOM_UTF8
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendloom.model import DSP
from spendloom.operators.selection import all_files
from spendloom.sources.landing import LandingFolder
from spendloom.sources.scratch import ScratchSpace
from tests.builders import DSP_HEADER
from tests.compare import assert_rows_equal, explain_plan

N_LINES = 5000


@pytest.fixture
def landing(spark, tmp_path, configure) -> LandingFolder:
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "32k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    return LandingFolder(spark, str(tmp_path))


def random_names() -> list[str]:
    """Generate random campaign names that compress poorly."""
    rng = Random(0)
    return [f"{rng.getrandbits(192):x}" for _ in range(N_LINES)]


def make_csv_bytes(names: list[str]) -> bytes:
    return "\r\n".join(
        [DSP_HEADER, *(f'd,1,"{name}",2,3,4' for name in names)]
    ).encode()


def test_detects_corrupt_archives_without_blocking_valid_ones(spark, tmp_path, landing):
    csv_bytes = make_csv_bytes(random_names())
    valid_files = {
        "one.gz": gzip.compress(csv_bytes),
        "joined.gz": gzip.compress(csv_bytes[:999]) + gzip.compress(csv_bytes[999:]),
        "stored.gz": gzip.compress(csv_bytes + b"\n\n\r\n", compresslevel=0),
        "blocks.bz2": bz2.compress(csv_bytes, compresslevel=1),
        "frame.zst": pa.compress(csv_bytes, "zstd", True),
    }
    # Deliberately corrupt copies of the archives by truncating or altering their bytes.
    corrupt_files = {
        f"cut {name}": content[:-5] for name, content in valid_files.items()
    }
    corrupt_files["altered.gz"] = valid_files["stored.gz"].replace(b"d,1,", b"d,2,", 1)
    for name, content in {
        **valid_files,
        **corrupt_files,
        "void.gz": gzip.compress(b""),
    }.items():
        (tmp_path / name).write_bytes(content)
    scan = landing.scan(DSP, all_files, ScratchSpace(spark))
    assert_rows_equal(
        scan.lines.groupBy("file_name").count(),
        [(name, N_LINES) for name in valid_files],
    )
    reasons = {**dict.fromkeys(corrupt_files, "broken archive"), "void.gz": "empty"}
    assert_rows_equal(scan.unreadable.select("file_name", "reason"), reasons.items())


def test_compressed_and_uncompressed_files_yield_same_records(spark, tmp_path, landing):
    names = [f"{name[:9]}\né,\r\n\n{name[9:]}" for name in random_names()] + [
        "long\n" * 9000,
        "wide" * 9000,
    ]
    csv_bytes = BOM_UTF8 + make_csv_bytes(names)
    files = {"plain.csv": csv_bytes, "packed.csv.gz": gzip.compress(csv_bytes)}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lines_df = landing.scan(DSP, all_files, ScratchSpace(spark)).lines
    assert_rows_equal(
        lines_df.select("file_name", "campaign"),
        [(file, name) for file in files for name in names],
    )


def test_archive_is_decompressed_once_and_parsed_in_parallel(
    tmp_path, landing, configure, written_plans
):
    configure(
        {"parquet.block.size": str(2**15), "parquet.page.size.row.check.min": "1"}
    )
    (tmp_path / "large.gz").write_bytes(gzip.compress(make_csv_bytes(random_names())))
    pages = landing.pages(DSP, landing.deliveries(DSP))
    lines_df = next(pages).lines
    partition_sizes = [
        row["count"]
        for row in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_LINES and max(partition_sizes) < N_LINES / 3
    assert (
        sum("MapInArrow" in plan for plan in (*written_plans, explain_plan(lines_df)))
        == 1
    )
