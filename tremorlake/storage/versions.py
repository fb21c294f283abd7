"""Versioned output directories, so an overwrite never deletes data or exposes a partial write.

Each write goes to a new ``<number>-<run id>`` directory, which is committed only once Spark writes
its ``_SUCCESS`` marker. Concurrent writers to the same output are not supported.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

from tremorlake.storage.filesystem import exists, glob

_RUN_ID_PATTERN = r"[\w.-]+"
_VERSION_FOLDER_PATTERN = re.compile(rf"/(\d+)-({_RUN_ID_PATTERN})$")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    run_id: str
    path: str


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def validate_run_id(run_id: str) -> str:
    if not re.fullmatch(_RUN_ID_PATTERN, run_id):
        raise ValueError(
            f"a run id may hold letters, digits, '_', '.' and '-' only: {run_id!r}"
        )
    return run_id


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List all versions under ``path``, committed or not, oldest first, with one listing call."""
    matches = filter(
        None, map(_VERSION_FOLDER_PATTERN.search, glob(spark, f"{path}/*"))
    )
    return sorted(Version(int(match[1]), match[2], match.string) for match in matches)


def find_latest_committed(
    spark: SparkSession, versions: list[Version]
) -> Version | None:
    """Return the latest committed version, if any, without checking older ones."""
    return next(
        (v for v in reversed(versions) if exists(spark, f"{v.path}/_SUCCESS")), None
    )


def write_version(
    spark: SparkSession, writer: DataFrameWriter, path: str, run_id: str | None = None
) -> str:
    """Write the next version under ``path`` and return its directory."""
    versions = list_versions(spark, path)
    next_number = versions[-1].number + 1 if versions else 1
    version_dir = f"{path}/{next_number:08d}-{validate_run_id(run_id or new_run_id())}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        version_dir
    )
    return version_dir
