"""Synthetic ad-server files with names that Spark's file sources skip or fail on. Some are deliberately corrupt."""

from __future__ import annotations

import gzip
from pathlib import Path

from tests.builders import DCM_HEADER, write_delivery

SPECIAL_FILE_NAMES = (
    "dcm.csv",
    "_x/dcm.csv",
    ".dcm.csv",
    "dcm_2026-04-01T06:00.csv",
    "dcm_false.csv.gz",
    "dcm_real.csv.gz",
)
UNREADABLE_FILES = {
    "dcm_cut.csv.gz": "broken archive",
    "dcm_empty.csv": "empty",
    "dcm.csv._COPYING_": "upload in progress",
}


def write_special_name_files(folder: Path) -> None:
    """Write the test files. Each file in ``SPECIAL_FILE_NAMES`` has one record, with the file name as its campaign."""
    for name in (*SPECIAL_FILE_NAMES, *UNREADABLE_FILES):
        write_delivery(folder, name, DCM_HEADER, f"2026-01-01,1,{name},1,video,1,1,1")
    archive = gzip.compress((folder / "dcm_real.csv.gz").read_bytes())
    for name, content in {
        "dcm_real.csv.gz": archive,
        "dcm_cut.csv.gz": archive[:-20],
        "dcm_empty.csv": b"",
    }.items():
        (folder / name).write_bytes(content)
