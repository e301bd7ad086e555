"""Read image files as raw bytes, without decoding them."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from casegraph.folders import Folder, materialize
from casegraph.operators.joins import union_all
from casegraph.sources.literals import literal_table
from casegraph.sources.tables import read_table

IMAGE_EXTENSIONS = ("gif", "jpg", "png")

_BYTES_PER_BATCH = 16 << 20


def read_files(
    spark: SparkSession, source: str, subfolder: str, path_filter: Column | None = None
) -> DataFrame:
    """Recursively read files matching ``path_filter`` as ``file_path`` (prefixed with ``subfolder``) and ``file_bytes``.

    Files are read from ``<source>/<subfolder>/`` or, if that does not exist, from the ``photo_files`` table, which
    packs a directory tree of many small files. Spark's built-in file source skips empty files and names starting
    with a dot or an underscore, so tasks list and read directories through PyArrow filesystems instead.
    """
    folder = Folder(spark, source)
    path_filter = lit(True) if path_filter is None else path_filter
    if folder.exists(subfolder):
        root_uri = folder.arrow_uri()
        return _read_file_contents(
            _list_files(spark, root_uri, subfolder).filter(path_filter), root_uri
        )
    files_df = read_table(spark, source, "photo_files")
    return files_df.filter(
        col("file_path").startswith(f"{subfolder}/") & path_filter
    ).select("file_path", "file_bytes")


def read_images(spark: SparkSession, source: str, subfolder: str) -> DataFrame:
    """Read the files directly in a folder whose extension is in ``IMAGE_EXTENSIONS`` (lowercase only)."""
    relative_path = substr("file_path", lit(len(subfolder) + 2))
    return read_files(
        spark,
        source,
        subfolder,
        relative_path.rlike(rf"\A[^/]*\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z"),
    )


def _list_files(spark: SparkSession, root_uri: str, subfolder: str) -> DataFrame:
    """Return every ``file_path`` in a directory tree, using a parallel breadth-first listing."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            file_infos = filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{parent}")
            )
            entries = [
                entry
                for entry in file_infos
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            paths = pa.array(
                [f"{parent}/{entry.base_name}" for entry in entries], pa.string()
            )
            is_file = pa.array([entry.is_file for entry in entries], pa.bool_())
            yield pa.record_batch({"file_path": paths, "is_file": is_file})

    level_dfs = []
    dirs_df = literal_table(spark, [[subfolder]], "file_path string")
    while not dirs_df.isEmpty():
        level_dfs.append(
            materialize(
                _repartition_paths(dirs_df).mapInArrow(
                    list_children, "file_path string, is_file boolean"
                )
            )
        )
        dirs_df = level_dfs[-1].filter("NOT is_file")
    return union_all(level_dfs).filter("is_file").select("file_path")


def _read_file_contents(paths_df: DataFrame, root_uri: str) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), rows, batch_bytes = (
            fs.FileSystem.from_uri(root_uri),
            [],
            0,
        )
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                rows.append({"file_path": path, "file_bytes": stream.read()})
            if (
                batch_bytes := batch_bytes + len(path) + len(rows[-1]["file_bytes"])
            ) > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return _repartition_paths(paths_df).mapInArrow(
        read_partition, "file_path string, file_bytes binary"
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce these small but I/O-heavy partitions."""
    return paths_df.repartition(
        int(paths_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
