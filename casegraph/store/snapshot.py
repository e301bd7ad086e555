"""Point-in-time reads of a store as of a given commit."""

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casegraph.catalog.model import Catalog
from casegraph.folders import Folder
from casegraph.operators.graph import EDGE_ID, FACT_RULE, FACT_SCHEMA, KEYED_FACT_RULE
from casegraph.operators.rejects import REJECT_COLUMN, REJECT_TYPE
from casegraph.store.manifest import Manifest, Version

SCOPE_SEPARATOR = "@"


def quarantine_set_name(load_name: str) -> str:
    """Return the name of the set that holds a load's rejected rows."""
    return f"quarantine.{load_name}"


class Snapshot:
    """A consistent view of all sets. Its DataFrames are isolated from later loads."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: Manifest):
        self._spark = spark
        self._folder = folder
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest.sets

    @property
    def number(self) -> int:
        """The commit number of this snapshot."""
        return self._manifest.number

    @property
    def sets(self) -> list[str]:
        """The names of all sets, including reports and quarantines."""
        return sorted(self._manifest.sets)

    @property
    def catalog(self) -> Catalog:
        """The catalog of types and sets registered by loads."""
        return self._manifest.catalog

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed by loads, such as a fitted model or a stream offset."""
        return self._manifest.notes

    def versions(self, name: str) -> int:
        """Return the number of versions of a set. Versions are numbered from 1, and the last is current."""
        return len(self._manifest.sets.get(name, ()))

    def version(self, name: str, version_number: int | None = None) -> Version:
        """Return the given version of a set, defaulting to the current one."""
        if name not in self:
            raise KeyError(
                f"{self._folder.location} has no set {name!r}; it has {self.sets}"
            )
        if version_number is not None and not 1 <= version_number <= self.versions(
            name
        ):
            raise KeyError(
                f"{name} has versions 1 to {self.versions(name)}, not {version_number}"
            )
        return self._manifest.sets[name][
            -1 if version_number is None else version_number - 1
        ]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a set at the given version, defaulting to the current one."""
        set_version = self.version(name, version)
        rule = set_version.layout.rule
        states_df = self.states(set_version)
        return rule.finish(states_df) if rule else states_df

    def states(self, set_version: Version) -> DataFrame:
        """Combine a version's parts into one merge state per key. A single part is read without a shuffle."""
        rule = set_version.layout.rule
        df = self._scan(set_version.layout.schema, set_version.parts)
        return rule.combine(df) if rule and len(set_version.parts) > 1 else df

    def read_unmerged(self, name: str) -> DataFrame:
        """Read a set without merging its parts. This avoids a shuffle, but a key may appear once per part."""
        set_version = self.version(name)
        rule = set_version.layout.rule
        df = self._scan(set_version.layout.schema, set_version.parts)
        return rule.finish(df) if rule else df

    def graph(self, *names: str) -> DataFrame:
        """Read the current facts of the named entity and edge sets (all by default), ignoring missing sets.

        An unscoped name matches that set in every scope. The result includes ``edge_id`` if any set has keyed edges.
        """
        parts_by_set = defaultdict(list)
        schema = FACT_SCHEMA
        for name, versions in self._manifest.sets.items():
            unscoped_name = name.partition(SCOPE_SEPARATOR)[0]
            rule = versions[-1].layout.rule
            if rule in (FACT_RULE, KEYED_FACT_RULE) and (
                not names or name in names or unscoped_name in names
            ):
                parts_by_set[unscoped_name] += versions[-1].parts
                schema = (
                    f"{FACT_SCHEMA}, {EDGE_ID} string"
                    if rule == KEYED_FACT_RULE
                    else schema
                )
        deduplicated_parts = [
            parts[0] for parts in parts_by_set.values() if len(parts) == 1
        ]
        overlapping_parts = [
            part for parts in parts_by_set.values() if len(parts) > 1 for part in parts
        ]
        facts_df = self._scan(schema, deduplicated_parts)
        return (
            facts_df.union(self._scan(schema, overlapping_parts).distinct())
            if overlapping_parts
            else facts_df
        )

    def quarantine(self, load_name: str) -> DataFrame:
        """Read the rejects from all runs of a load as ``source, source_row, set_name, field, reason, text``."""
        name = quarantine_set_name(load_name)
        rejects_df = (
            self.read(name)
            if name in self
            else self._scan(f"{REJECT_COLUMN} {REJECT_TYPE}", [])
        )
        return rejects_df.select(f"{REJECT_COLUMN}.*")

    def export_path(self, name: str) -> str:
        """Return the directory of the latest completed export for ``name``."""
        return self._folder.path(self._manifest.exports[name])

    def _scan(self, schema: StructType | str, parts: list[str]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], schema).filter("false")
        return self._spark.read.schema(schema).parquet(*map(self._folder.path, parts))
