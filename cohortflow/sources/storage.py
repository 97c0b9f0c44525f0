"""Saved result tables with atomic replacement.

A saved table is a folder ``<root>/<name>/`` holding one sub-folder per
version, ``v<sortable stamp>``.  A version is written by Spark as Parquet and
becomes visible only when the ``_COMMITTED`` marker is created after the write
job has finished, so readers never see a half-written table and a crashed
write leaves nothing a reader would pick up.  Readers take the newest committed
version; saving again therefore replaces the table in one step.

Older versions are kept as history: this module only ever deletes folders
that it wrote itself in the same run: those of failed writes and of staged rows.  All file-system access goes
through the Hadoop ``FileSystem`` of the session, so the root may be a local
folder in tests or a shared cluster file system in production.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import time
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
META_FILE = "_META.json"
SCHEMA_FILE = "_SCHEMA.json"
STAGED_ROW_GROUP_BYTES = 16 * 1024 * 1024
_VERSION = re.compile(r"^v\d{20}-[0-9a-f]{8}$")


class _FileSystem:
    """Thin view of the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [st.getPath().getName() for st in self._fs(path).listStatus(self._path(path))]

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(p.getFileSystem(self._conf).makeQualified(p).toString())

    def file_listing(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of data files under ``path``, recursively."""
        fs = self._fs(path)
        if not fs.exists(self._path(path)):
            return []
        found = []
        it = fs.listFiles(self._path(path), True)
        while it.hasNext():
            st = it.next()
            name = st.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            found.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
        return sorted(found)


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def session_work_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context) is used as given.  Only a local-mode session without that setting
    gets a fresh temporary folder, which is then also set as its checkpoint
    folder; a cluster session without it is an error, because a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder for saved results and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="cohortflow-")
        warnings.warn(f"spark.checkpoint.dir is unset; using local folder {root}", stacklevel=2)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def default_output_dir(spark: SparkSession, input_dir: str) -> str:
    """Output folder for results computed from ``input_dir``; the same in every session.

    It lies in the folder that ``spark.checkpoint.dir`` names, or in the session's own
    work root where that isn't set.
    """
    session_root = session_work_root(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", session_root)
    full = _FileSystem(spark).qualify(os.path.normpath(input_dir) if "://" not in input_dir else input_dir.rstrip("/"))
    digest = hashlib.sha256(full.encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/cohortflow/{os.path.basename(full)}-{digest}"


class TableStore:
    """Named result tables under one root folder, replaced atomically on save."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """Names of all tables, complete or not."""
        return self._fs.list_names(self.root)

    def versions(self, name: str) -> list[str]:
        """Committed versions of ``name``, oldest first."""
        base = self.table_dir(name)
        names = sorted(n for n in self._fs.list_names(base) if _VERSION.match(n))
        return [n for n in names if self._fs.exists(f"{base}/{n}/{COMMIT_MARKER}")]

    def latest_path(self, name: str) -> str | None:
        found = self.versions(name)
        return f"{self.table_dir(name)}/{found[-1]}" if found else None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def meta(self, name: str) -> dict[str, Any]:
        path = self.latest_path(name)
        if path is None:
            return {}
        meta_path = f"{path}/{META_FILE}"
        if not self._fs.exists(meta_path):
            return {}
        return json.loads(self._fs.read_text(meta_path))

    def load(self, name: str, side: str | None = None) -> DataFrame:
        """The newest version of a table, or the side table ``side`` that was saved with it."""
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no saved table {name!r} under {self.root}")
        return self.load_path(f"{path}/_{side}" if side else path)

    def load_path(self, path: str) -> DataFrame:
        """A table at ``path`` with the schema it was saved with, also where it has no rows."""
        schema = StructType.fromJson(json.loads(self._fs.read_text(f"{path}/{SCHEMA_FILE}")))
        return self.spark.read.schema(schema).parquet(path)

    def is_complete(self, path: str) -> bool:
        """Whether a version is there as it was committed."""
        return self._fs.exists(f"{path}/{COMMIT_MARKER}")

    def has_side(self, name: str, side: str) -> bool:
        path = self.latest_path(name)
        return path is not None and self._fs.exists(f"{path}/_{side}")

    @contextmanager
    def staged(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """``df`` written beside the versions of ``name`` for the length of a ``with`` block.

        What reads it several times there computes it once.
        """
        path = f"{self.table_dir(name)}/_staged-{uuid.uuid4().hex}"
        try:
            # Parquet holds a row group in memory before it writes it, in every task at once.
            df.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(path)
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            if self._fs.exists(path):
                self._fs.delete(path)

    def save(
        self,
        df: DataFrame,
        name: str,
        *,
        partition_by: list[str] | None = None,
        meta: dict[str, Any] | None = None,
        sides: dict[str, DataFrame] | None = None,
    ) -> str:
        """Write ``df`` as the new version of ``name`` and make it visible once complete.

        Side tables are written with it and become visible in the same step.
        """
        path = f"{self.table_dir(name)}/{_new_version()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(path)
            self._fs.write_text(f"{path}/{SCHEMA_FILE}", df.schema.json())
            for side, rows in (sides or {}).items():
                rows.write.parquet(f"{path}/_{side}")
                self._fs.write_text(f"{path}/_{side}/{SCHEMA_FILE}", rows.schema.json())
            if meta is not None:
                self._fs.write_text(f"{path}/{META_FILE}", json.dumps(meta, sort_keys=True))
            self._fs.write_text(f"{path}/{COMMIT_MARKER}", "")
        except BaseException:
            if self._fs.exists(path):
                self._fs.delete(path)
            raise
        return path


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Data files under ``path`` with their sizes and modification times."""
    return _FileSystem(spark).file_listing(path)


def fingerprint(listing: list[tuple[str, int, int]]) -> str:
    """Short identity of a set of files, from their names, sizes and times."""
    return hashlib.sha256(json.dumps(listing).encode()).hexdigest()[:32]
