"""Transactional writes and compaction for a store."""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, ifnull, lit, nvl2
from pyspark.sql.types import StructType

from casegraph.catalog.model import Catalog
from casegraph.folders import Folder, new_scratch_path
from casegraph.functions.codes import decode
from casegraph.functions.identifiers import PATH_SAFE_PATTERN
from casegraph.functions.text import column
from casegraph.operators.merge import MergeRule
from casegraph.operators.rejects import REJECT_COLUMN, rejected
from casegraph.operators.set_rows import SetRows
from casegraph.session import submit
from casegraph.sources.csv_files import write_csv
from casegraph.store.manifest import Layout, Manifest, Version
from casegraph.store.snapshot import SCOPE_SEPARATOR, Snapshot, quarantine_set_name

MAX_PARTS = 24

_CONCURRENT_WRITES = 4
_MAX_COMMIT_ATTEMPTS = 10
_PARTITION_COLUMN = "set"
_QUARANTINE_FOLDER = "quarantine~"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Part:
    """The output of one write for one set. ``path`` is ``None`` if no rows were written to the set."""

    set_name: str
    layout: Layout
    path: str | None
    new_version: bool


def _folder_name(name: str) -> str:
    """Return ``name`` if it is path-safe, otherwise its SHA-256 digest."""
    return (
        name
        if re.fullmatch(PATH_SAFE_PATTERN, name)
        else hashlib.sha256(name.encode()).hexdigest()
    )


def _partition_value(rows: SetRows) -> Column:
    safe_names = {
        name: _folder_name(name) for name in rows.sets if _folder_name(name) != name
    }
    partition = (
        ifnull(decode(rows.destination, safe_names), rows.destination)
        if safe_names
        else rows.destination
    )
    if rows.scope is not None:
        partition = concat_ws(SCOPE_SEPARATOR, partition, rows.scope)
    return (
        nvl2(REJECT_COLUMN, lit(_QUARANTINE_FOLDER), partition)
        if REJECT_COLUMN in rows.frame.columns
        else partition
    )


def _layout(rows: SetRows, name: str) -> Layout:
    rule = rows.narrower.get(name, rows.rule)
    excluded_columns = {
        REJECT_COLUMN,
        *(set(rows.rule.key) - set(rule.key) if rule else ()),
    }
    return Layout(
        StructType(
            [field for field in rows.frame.schema if field.name not in excluded_columns]
        ),
        rule,
    )


class Load:
    """A group of writes that run concurrently and are committed atomically.

    Writing mapped rows first registers any of their types and sets missing from the catalog. Rejected
    rows are routed to the load's quarantine.
    """

    def __init__(self, spark: SparkSession, folder: Folder, name: str, pool: Executor):
        self.name = name
        self.spark = spark
        self._folder = folder
        self._pool = pool
        self._writes: list[Future[list[_Part]]] = []
        self._exporting: list[Future[str]] = []
        self._catalog = Catalog()
        self._exports: dict[str, str] = {}
        self._notes: dict[str, Any] = {}
        self._refreshed: set[str] = set()

    @property
    def sets(self) -> list[str]:
        """The names of the sets written by this load, excluding its quarantine."""
        return sorted(
            {part.set_name for part in self.finished_parts()}
            - {quarantine_set_name(self.name)}
        )

    def declare(self, catalog: Catalog) -> None:
        """Register a catalog's types and sets if they do not already exist in the store.

        Conflicts with stored definitions are logged and recorded in the note ``clashes.<load>``.
        """
        self._catalog = self._catalog.ensure(catalog)

    def replace(self, rows: SetRows) -> None:
        """Write each set as a new version. Earlier versions remain readable."""
        self._store(rows, lambda name: True)

    def refresh(self, rows: SetRows) -> None:
        """Like :meth:`replace`, but carry over the parts that were merged into the current versions."""
        self._refreshed.update(rows.sets)
        self.replace(rows)

    def merge(self, rows: SetRows, replacing: Collection[str] = ()) -> None:
        """Merge rows into the current version of each set, creating new versions for the sets in ``replacing``.

        Only the incoming rows are written, so the cost is independent of the size of the existing data.
        """
        self._store(rows, lambda name: name in replacing)

    def put(self, name: str, df: DataFrame) -> None:
        """Write a plain table, such as a report, as a new version."""
        self.replace(SetRows.table(name, df))

    def quarantine(self, df: DataFrame) -> None:
        """Quarantine the rejected rows of ``df``. ``replace``, ``merge`` and ``put`` do this automatically."""
        self.merge(SetRows.routed(rejected(df), lit(_QUARANTINE_FOLDER), ()))

    def export(self, name: str, write_fn: Callable[[str], None]) -> Future[str]:
        """Call ``write_fn`` with a new output directory, which becomes the current export for ``name``.

        Returns a future that resolves to the directory's path when the write completes.
        """
        self._exports[name] = f"exports/{_folder_name(name)}/{uuid.uuid4().hex}"
        path = self._folder.path(self._exports[name])

        def run_export() -> str:
            write_fn(path)
            return path

        self._exporting.append(submit(self._pool, self.spark, run_export))
        return self._exporting[-1]

    def export_csv(self, name: str, df: DataFrame) -> Future[str]:
        """Export a DataFrame as CSV files with a header."""
        return self.export(name, lambda path: write_csv(df, path))

    def note(self, name: str, value: Any) -> None:
        """Store a small JSON-serializable value in this load's commit metadata."""
        self._notes[name] = value

    def committed(self) -> Snapshot:
        """Return the latest committed snapshot, without this load's pending writes."""
        return Snapshot(self.spark, self._folder, Manifest.read(self._folder))

    def preview(self) -> Snapshot:
        """Return a snapshot that includes this load's pending writes, for pre-commit validation."""
        manifest = Manifest.read(self._folder)
        self.apply_to(manifest)
        return Snapshot(self.spark, self._folder, manifest)

    def apply_to(self, manifest: Manifest) -> None:
        """Wait for all writes to complete and record them in ``manifest``."""
        newly_versioned_sets = set()
        for part in self.finished_parts():
            versions = manifest.sets.setdefault(part.set_name, [])
            if not versions or (
                part.new_version and part.set_name not in newly_versioned_sets
            ):
                is_refresh = (
                    versions
                    and part.set_name.partition(SCOPE_SEPARATOR)[0] in self._refreshed
                )
                merged_parts = (
                    versions[-1].parts[versions[-1].base_parts :] if is_refresh else []
                )
                versions.append(
                    Version(
                        versions[-1].layout if merged_parts else part.layout,
                        merged_parts,
                    )
                )
                newly_versioned_sets.add(part.set_name)
            if not versions[-1].layout.fits(part.layout):
                raise ValueError(
                    f"set {part.set_name!r} is stored with other columns or another merge rule"
                )
            if part.path and part.new_version:
                versions[-1].parts.insert(0, part.path)
                versions[-1].base_parts += 1
            elif part.path:
                versions[-1].parts.append(part.path)
        if conflicts := manifest.catalog.clashes(self._catalog):
            _log.warning(
                "load %s clashes with the stored catalogue: %s", self.name, conflicts
            )
            manifest.notes[f"clashes.{self.name}"] = conflicts
        manifest.catalog = manifest.catalog.ensure(self._catalog)
        manifest.exports.update(self._exports)
        manifest.notes.update(self._notes)

    def finished_parts(self) -> list[_Part]:
        """Wait for all exports and writes and return the written parts, re-raising any failure."""
        for export_future in self._exporting:
            export_future.result()
        return [part for write_future in self._writes for part in write_future.result()]

    def _store(self, rows: SetRows, is_new_version: Callable[[str], bool]) -> None:
        self.declare(rows.catalog)
        self._writes.append(
            submit(self._pool, self.spark, self._write_sets, rows, is_new_version)
        )

    def _write_sets(
        self, rows: SetRows, is_new_version: Callable[[str], bool]
    ) -> list[_Part]:
        """Write one partition directory per set, plus one for rejected rows, in a single Spark job."""
        base_path = f"data/{_folder_name(self.name)}-{uuid.uuid4().hex}"
        df = rows.frame.withColumn(_PARTITION_COLUMN, _partition_value(rows))
        df.write.partitionBy(_PARTITION_COLUMN).parquet(self._folder.path(base_path))
        partition_dirs = {
            child.removeprefix(f"{_PARTITION_COLUMN}="): f"{base_path}/{child}"
            for child in self._folder.children(base_path)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

        parts = []
        if quarantine_path := partition_dirs.pop(_QUARANTINE_FOLDER, None):
            layout = Layout(
                StructType([df.schema[REJECT_COLUMN]]), MergeRule((REJECT_COLUMN,))
            )
            parts.append(
                _Part(
                    quarantine_set_name(self.name),
                    layout,
                    quarantine_path,
                    new_version=False,
                )
            )
        scopes = (
            {""}
            if rows.scope is None
            else {
                SCOPE_SEPARATOR + folder.partition(SCOPE_SEPARATOR)[2]
                for folder in partition_dirs
            }
        )
        paths = {
            name + scope: partition_dirs.pop(_folder_name(name) + scope, None)
            for name in rows.sets
            for scope in scopes
        }
        if partition_dirs:
            raise ValueError(
                f"rows were sent to {sorted(partition_dirs)}, which are not among the sets {rows.sets}"
            )
        layouts = {name: _layout(rows, name) for name in rows.sets}
        scoped_layouts = (
            (name + scope, layouts[name]) for name in rows.sets for scope in scopes
        )
        return parts + [
            _Part(name, layout, paths[name], is_new_version(name))
            for name, layout in scoped_layouts
        ]


class Store:
    """A collection of versioned sets at ``location``. Defaults to a new, empty store in shared scratch space.

    Sets are merge-on-read: each merge appends a part, and readers combine the parts. When a set exceeds
    ``max_parts``, its recent parts are compacted. An older part is included only once the parts after it
    add up to its size, which limits write amplification from frequent small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_path(spark, "store"))
        self.max_parts = max_parts

    def snapshot(self, commit_number: int | None = None) -> Snapshot:
        """Return a snapshot as of the given commit, defaulting to the latest."""
        return Snapshot(
            self.spark, self.folder, Manifest.read(self.folder, commit_number)
        )

    def history(self) -> Iterator[tuple[int, str, str]]:
        """Yield the number, timestamp and load name of each commit, newest first."""
        for commit_number in range(self.snapshot().number, 0, -1):
            manifest = Manifest.read(self.folder, commit_number)
            yield commit_number, manifest.made_at, manifest.made_by

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Call :meth:`Snapshot.read` on the latest snapshot."""
        return self.snapshot().read(name, version)

    def graph(self, *names: str) -> DataFrame:
        """Call :meth:`Snapshot.graph` on the latest snapshot."""
        return self.snapshot().graph(*names)

    def quarantine(self, load_name: str) -> DataFrame:
        """Call :meth:`Snapshot.quarantine` on the latest snapshot."""
        return self.snapshot().quarantine(load_name)

    @contextmanager
    def load(self, name: str) -> Iterator[Load]:
        """Open a load and commit it atomically on exit. If the block or a write fails, nothing is committed."""
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            load = Load(self.spark, self.folder, name, pool)
            yield load
            modified_sets = {part.set_name for part in load.finished_parts()}
        manifest = self._commit(name, load.apply_to)
        _log.info(
            "load %s committed %s to %s",
            name,
            ", ".join(sorted(modified_sets)) or "no set",
            self.folder.location,
        )
        for set_name in sorted(modified_sets):
            parts = manifest.sets[set_name][-1].parts
            if len(parts) > self.max_parts:
                self.compact(set_name, keep=self._dominant_parts(parts))

    @contextmanager
    def loads(self, names: Sequence[str]) -> Iterator[dict[str, Load]]:
        """Open multiple loads that write concurrently but commit sequentially, in the given order."""
        with ExitStack() as stack:
            loads_by_name = {
                name: stack.enter_context(self.load(name))
                for name in reversed(dict.fromkeys(names))
            }
            yield dict(reversed(loads_by_name.items()))

    def replace(self, load_name: str, rows: SetRows) -> None:
        """Run a single :meth:`Load.replace` in its own load."""
        with self.load(load_name) as load:
            load.replace(rows)

    def merge(
        self, load_name: str, rows: SetRows, replacing: Collection[str] = ()
    ) -> None:
        """Run a single :meth:`Load.merge` in its own load."""
        with self.load(load_name) as load:
            load.merge(rows, replacing)

    def compact(self, name: str, keep: int = 0) -> None:
        """Compact the merged parts of a set's current version into one, skipping at least the first ``keep`` parts.

        The new part is sorted by the merge key. A set with a single part is read without a shuffle.
        """
        snapshot = self.snapshot()
        version_number = snapshot.versions(name)
        current = snapshot.version(name)
        keep = max(keep, current.base_parts)
        if len(current.parts) - keep < 2:
            return
        path = f"data/{_folder_name(name)}-{uuid.uuid4().hex}"
        compacted_df = snapshot.states(Version(current.layout, current.parts[keep:]))
        rule = current.layout.rule
        (
            compacted_df.orderBy(*map(column, rule.key)) if rule else compacted_df
        ).write.parquet(self.folder.path(path))

        def swap_parts(manifest: Manifest) -> None:
            parts = manifest.sets[name][version_number - 1].parts
            if parts[: len(current.parts)] == current.parts:
                parts[keep : len(current.parts)] = [path]

        self._commit(f"compaction of {name}", swap_parts)

    def _dominant_parts(self, parts: list[str]) -> int:
        """Count the leading parts that are each larger than all later parts combined, excluding the last two."""
        sizes = [self.folder.size(part) for part in parts]
        return next(
            (i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )

    def _commit(
        self, committed_by: str, update_manifest: Callable[[Manifest], None]
    ) -> Manifest:
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            manifest = Manifest.read(self.folder)
            update_manifest(manifest)
            if manifest.publish_next(self.folder, committed_by):
                return manifest
        raise OSError(f"could not commit to {self.folder.location}")
