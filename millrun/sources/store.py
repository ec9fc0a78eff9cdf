"""Stored tables: one catalog namespace per layer, one external table per result.

A :class:`TableStore` maps a namespace (``raw``, ``clean``, ``analyses`` ...)
to a folder under a root path.  A write replaces the table whole (rows and
schema), so re-running a job gives identical tables and a stopped write is
healed by running it again.  The root should be shared storage that every
executor sees; :func:`work_root` derives one from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_VERSION = re.compile(r"^v[0-9]+$")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session (a test or a laptop run) names none, a fresh private
    folder is created and set as the checkpoint folder, so later
    ``checkpoint()`` calls and stored tables share it.  A cluster session
    without the setting is an error: a machine-local folder is not visible
    to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="millrun-checkpoints-")
        log.warning("spark.checkpoint.dir is unset on a local session; using %s", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for stored tables of one run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of shared storage: small there, and its size is known to later joins."""
    folder = work_root(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def for_each_at_once(names: Iterable, job: Callable, on_done: Callable | None = None, at_once: int = 4) -> None:
    """Run ``job(name)`` for names that do not depend on each other, ``at_once`` at a time.

    The last tasks of one job then leave no cores idle, because those of the
    next ones run beside them.  ``on_done(name)`` is called in the caller's
    thread for every job that ends well, also after another has failed.  The
    first failure is raised once the jobs that had begun are over; no further
    job begins.
    """
    stopped, failure = threading.Event(), None

    def run(name) -> bool:
        if stopped.is_set():
            return False
        try:
            job(name)
        except BaseException:
            stopped.set()
            raise
        return True

    with ThreadPoolExecutor(at_once) as pool:
        begun = {pool.submit(run, name): name for name in names}
        try:
            for ended in as_completed(begun):
                if ended.exception():
                    failure = failure or ended.exception()
                elif ended.result() and on_done:
                    on_done(begun[ended])
        finally:  # also when on_done fails
            stopped.set()
    if failure:
        raise failure


class SchemaMismatch(ValueError):
    """A result does not have the columns and types its table must hold."""


class TableStore:
    """Catalog namespace ``namespace`` whose tables live under ``<root>/<namespace>.db``.

    Each version of a table has a numbered folder, and the catalog names the
    one that readers get.  Earlier versions stay until they are removed.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str, fmt: str = "parquet"):
        if not _NAME.match(namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.fmt = fmt
        self.location = f"{self.root}/{namespace}.db"
        self._written: set[str] = set()

    def create(self) -> "TableStore":
        """Create the namespace if it does not exist."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.location}'")
        return self

    def qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.namespace}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """True when the table exists under the exact name :meth:`write` uses."""
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def write(self, df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Replace table ``name`` whole with ``df`` and return the stored table.

        The table is switched to the new version in one step once all rows are
        written, so its readers find one version or the other, whole.  Only a
        table whose columns change is missing for a moment.  A DataFrame read
        earlier keeps its version, and a stopped write leaves the table as it
        was.

        With ``schema`` given, the result must have exactly those column names
        and types (nullability aside) or nothing is written.
        """
        if schema is not None:
            check_schema(df.schema, schema, name)
        self.create()
        folder = f"{self.path(name)}/v{max(self._folders(name), default=0) + 1}"
        df.write.format(self.fmt).save(folder)
        self._written.add(folder)
        table = self.qualified(name)
        if self.exists(name) and _columns(self.read(name).schema) == _columns(df.schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, path=folder, source=self.fmt)
        return self.read(name)

    def _files(self, path: str):
        """The file system that holds ``path``, and the path as it takes it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _folders(self, name: str) -> dict[int, bool]:
        """Number of every version's folder, and whether its rows were all written."""
        files, path = self._files(self.path(name))
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return {int(n[1:]): files.exists(self._files(f"{self.path(name)}/{n}/_SUCCESS")[1])
                for n in names if _VERSION.match(n)}

    def versions(self, name: str) -> list[int]:
        """Numbers of the versions of table ``name`` that are kept, oldest first."""
        return sorted(n for n, whole in self._folders(name).items() if whole)

    def current_version(self, name: str) -> int:
        """Number of the version that readers get."""
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return int([r.data_type for r in about if r.col_name == "Location"][-1].rstrip("/").rpartition("/v")[2])

    def read_version(self, name: str, version: int) -> DataFrame:
        if version not in self.versions(name):
            raise KeyError(f"{name} has no version {version}")
        return self.spark.read.format(self.fmt).load(f"{self.path(name)}/v{version}")

    def restore(self, name: str, version: int) -> DataFrame:
        """Undo later writes: the rows of ``version`` become a new version, which readers get from then on."""
        return self.write(self.read_version(name, version), name)

    def remove_versions(self, name: str, versions) -> None:
        """Delete earlier versions that this object has written; the folders of others are for their owner to delete."""
        for version in versions:
            folder = f"{self.path(name)}/v{version}"
            if version == self.current_version(name):
                raise ValueError(f"version {version} of {name} is in use")
            if folder not in self._written:
                raise ValueError(f"{folder} was not written here; its owner can delete it")
            files, path = self._files(folder)
            files.delete(path, True)
            self._written.discard(folder)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to table ``name``, which is made if it does not exist."""
        self.create()
        writer = df.write.mode("append").format(self.fmt)
        if not self.exists(name):
            writer = writer.option("path", f"{self.path(name)}/{uuid.uuid4().hex[:12]}")
        writer.saveAsTable(self.qualified(name))


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, expected: T.StructType, name: str = "table") -> None:
    got, want = _columns(actual), _columns(expected)
    if got != want:
        raise SchemaMismatch(f"{name}: schema {got} differs from {want}")
