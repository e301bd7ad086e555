"""Hadoop file system helpers and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from casegraph.session import submit

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_run_folders_by_root: dict[str, str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """Access small files under a base path through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(self.path(name)))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder."""
        statuses = self._files.listStatus(self._path(self.path(name)))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._files.getContentSummary(self._path(self.path(name))).getLength()

    def qualified(self) -> str:
        """Return the fully qualified location, including its scheme, as Spark reports it in file paths."""
        return self._files.makeQualified(self._path(self.location)).toString()

    def uri(self) -> str:
        """Return the fully qualified location as a percent-encoded URI."""
        return (
            self._files.makeQualified(self._path(self.location)).toUri().toASCIIString()
        )

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI, for tasks that open files directly."""
        return self.uri().replace("s3a://", "s3://", 1)

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the process exits."""
        temp_path = self.path(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path(temp_path))
        self._files.deleteOnExit(self._path(temp_path))
        return temp_path

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self.path(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path(temp_path))
        try:
            yield temp_path
        finally:
            self._files.delete(self._path(temp_path), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self.path(name)))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a temporary file and rename it to ``name`` once complete. Return False if ``name`` already exists."""
        target_path = self._path(self.path(name))
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder named by ``spark.checkpoint.dir``.

    Scratch tables hold personal data, so they lie in a folder of this run that is removed when the run ends.
    Only a local session falls back on a temporary folder; on a cluster, executors would not share it.
    """
    return (
        f"{_scratch_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the context, so streams do not accumulate them."""
    with Folder(spark, _get_run_folder(spark)).short_lived("scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casegraph-"))
        root = sc.getCheckpointDir()
    if root not in _run_folders_by_root:
        _run_folders_by_root[root] = Folder(spark, root).new_temporary("casegraph")
    return _run_folders_by_root[root]


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage.

    The result survives executor loss and, unlike a checkpoint, has accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_paged(frame: DataFrame, page_rows: int) -> DataFrame:
    """Like :func:`materialize`, with small Parquet pages so that filters on a sorted column can skip pages."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.option("parquet.page.row.count.limit", page_rows).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    with ThreadPoolExecutor(len(frames)) as pool:
        futures = [
            submit(pool, frame.sparkSession, copy_context().run, materialize, frame)
            for frame in frames
        ]
    return [future.result() for future in futures]
