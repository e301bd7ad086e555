"""Commit manifests that record the contents of a store."""

import json
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql.types import StructType

from casegraph.catalog.model import Catalog
from casegraph.folders import Folder
from casegraph.operators.merge import MergeRule, MergePolicy


@dataclass(frozen=True)
class Layout:
    """The schema of a set's files and the rule for merging rows with the same key."""

    schema: StructType
    rule: MergeRule | None

    def fits(self, other: "Layout") -> bool:
        """Return whether the layouts are compatible, so that their files can be read as one set."""
        return (
            self.rule == other.rule
            and self.schema.simpleString() == other.schema.simpleString()
        )

    def to_json(self) -> str:
        rule = self.rule and {"key": self.rule.key, "policies": self.rule.policies}
        return json.dumps({"schema": self.schema.jsonValue(), "rule": rule})

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        data = json.loads(text)
        rule = data["rule"] and MergeRule(
            tuple(data["rule"]["key"]),
            {
                name: MergePolicy(policy)
                for name, policy in data["rule"]["policies"].items()
            },
        )
        return cls(StructType.fromJson(data["schema"]), rule)


@dataclass
class Version:
    """One version of a set, stored as data directories (*parts*) relative to the store root.

    The first ``base_parts`` parts were written by the load that created the version; merges added the rest.
    """

    layout: Layout
    parts: list[str] = field(default_factory=list)
    base_parts: int = 0


@dataclass
class Manifest:
    """The state of a store as of commit ``number``, with that commit's load name and timestamp."""

    number: int = 0
    sets: dict[str, list[Version]] = field(default_factory=dict)
    catalog: Catalog = field(default_factory=Catalog)
    exports: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    made_by: str | None = None
    made_at: str | None = None

    @classmethod
    def read(cls, folder: Folder, commit_number: int | None = None) -> "Manifest":
        """Read the manifest of the given commit, defaulting to the latest. Commit 0 is the empty store."""
        commit_number = (
            _find_latest_commit_number(folder)
            if commit_number is None
            else commit_number
        )
        if commit_number == 0:
            return cls()
        data = json.loads(folder.read_text(_file_name(commit_number)))
        layouts = [Layout.from_json(text) for text in data["layouts"]]
        sets = {
            name: [
                Version(**version | {"layout": layouts[version["layout"]]})
                for version in versions
            ]
            for name, versions in data["sets"].items()
        }
        catalog = Catalog.from_json(data["catalog"])
        return cls(
            commit_number,
            sets,
            catalog,
            data["exports"],
            data["notes"],
            data["made_by"],
            data["made_at"],
        )

    def publish_next(self, folder: Folder, committed_by: str) -> bool:
        """Publish this manifest as commit ``number + 1``. Return False if a concurrent writer committed first."""
        layout_indexes: dict[str, int] = {}

        def serialize_version(version: Version) -> dict[str, Any]:
            return vars(version) | {
                "layout": layout_indexes.setdefault(
                    version.layout.to_json(), len(layout_indexes)
                )
            }

        data = {
            "sets": {
                name: [serialize_version(version) for version in versions]
                for name, versions in self.sets.items()
            },
            "layouts": list(layout_indexes),
            "catalog": self.catalog.to_json(),
            "exports": self.exports,
            "notes": self.notes,
            "made_by": committed_by,
            "made_at": datetime.now(UTC).isoformat(timespec="seconds"),
        }
        return folder.publish_text(_file_name(self.number + 1), json.dumps(data))


def _file_name(commit_number: int) -> str:
    return f"commits/{commit_number:010d}.json"


def _find_latest_commit_number(folder: Folder) -> int:
    """Find the latest commit by binary search to avoid listing the full log. Commit numbers have no gaps."""
    low, high = 0, 1
    while folder.exists(_file_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if folder.exists(_file_name(mid)) else (low, mid)
    return low
