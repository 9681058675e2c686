"""Numbered versions of an extract in one folder.

Each save writes its tables to a folder of their own. Only when all of them are complete
does a small file, the manifest, give that folder the next version number. So a version
has all its tables or doesn't exist, a reader keeps the files it started with while newer
versions are saved, and a save that stops midway changes nothing: the next one goes on
with the same number. Nothing saved is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.snapshot import write_snapshot
from bidlens.sources.storage import file_system

MANIFESTS = "versions"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The version numbers in the folder ``root``, ascending."""
    files, folder = file_system(spark, f"{root}/{MANIFESTS}")
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def version_folder(spark: SparkSession, root: str, version: int | None = None) -> str:
    """The folder with the tables of a version, by default the newest. ``BidData`` and
    the other readers take it like any folder of tables."""
    known = versions(spark, root)
    version = version or (known[-1] if known else None)
    if version not in known:
        raise LookupError(f"{root} has no version {version or ''}".rstrip())
    files, manifest = file_system(spark, f"{root}/{MANIFESTS}/{version}")
    stream = files.open(manifest)
    try:
        return f"{root}/{stream.readUTF()}"
    finally:
        stream.close()


def _publish(spark: SparkSession, root: str, data: str) -> int:
    """Gives the complete tables in ``data`` the next free number. Renaming makes the
    manifest appear at once with its content."""
    files, draft = file_system(spark, f"{root}/{data}/manifest")
    stream = files.create(draft, False)
    stream.writeUTF(data)
    stream.close()
    files.mkdirs(file_system(spark, f"{root}/{MANIFESTS}")[1])
    while True:
        number = (versions(spark, root) or [0])[-1] + 1
        manifest = file_system(spark, f"{root}/{MANIFESTS}/{number}")[1]
        if not files.exists(manifest) and files.rename(draft, manifest):
            return number


def save_version(tables: dict[str, DataFrame], root: str) -> int:
    """Saves all tables as the next version and returns its number."""
    spark = next(iter(tables.values())).sparkSession
    data = f"data-{uuid.uuid4().hex}"
    write_snapshot(tables, f"{root}/{data}")
    return _publish(spark, root, data)
