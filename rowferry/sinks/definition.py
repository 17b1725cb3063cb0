"""Table and snapshot metadata."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from rowferry.operators.catalog import MAX_CLUSTER_COLUMNS
from rowferry.operators.changes import DELETED_COL, POSITION_COLS

MAX_STALENESS_MINUTES = 15


@dataclass(frozen=True)
class TableDefinition:
    """Schema and metadata persisted with a table. All columns are nullable.

    Attributes:
        columns: Names and types of the columns visible to readers.
        primary_key: The declared primary key. The table is clustered by its first four columns.
        merge_key: The columns used to match changes in a merge; empty for an append-only table.
        order: The ordering columns that determine the latest change for a key.
        hidden: Names and types of columns that are stored but not exposed to readers.
        text_lengths: The declared maximum length of each string column.
        max_staleness_minutes: How far the snapshot may lag behind the change log.
        properties: Additional metadata that must stay consistent across runs.
        lookup_key: The subset of the merge key used for bucketing and lookups; empty to use the full key.
    """

    columns: Sequence[Sequence[str]]
    primary_key: Sequence[str] = ()
    merge_key: Sequence[str] = ()
    order: Sequence[str] = POSITION_COLS
    hidden: Sequence[Sequence[str]] = ()
    text_lengths: dict[str, int] = field(default_factory=dict)
    max_staleness_minutes: int = MAX_STALENESS_MINUTES
    properties: dict[str, Any] = field(default_factory=dict)
    lookup_key: Sequence[str] = ()

    @property
    def cluster_columns(self) -> list[str]:
        """The columns that each file is sorted by."""
        return list(self.primary_key[:MAX_CLUSTER_COLUMNS])

    @property
    def bucket_key(self) -> Sequence[str]:
        """The columns hashed to assign a row to a bucket."""
        return self.lookup_key or self.merge_key

    @property
    def stored_columns(self) -> dict[str, str]:
        """The physical schema of the data files, as a mapping of column name to type."""
        return dict([*self.columns, *self.hidden]) | (
            {DELETED_COL: "boolean"} if self.merge_key else {}
        )

    @property
    def published_properties(self) -> dict[str, str]:
        """The table properties published to the catalog."""
        return {
            "primary_key": ",".join(self.primary_key),
            "cluster_columns": ",".join(self.cluster_columns),
            "max_staleness_minutes": str(self.max_staleness_minutes),
            "renamed_columns": json.dumps(self.properties.get("renamed", {})),
        }

    def with_columns(self, *columns: tuple[str, str]) -> TableDefinition:
        """Return a copy of this definition with the given columns appended."""
        return replace(self, columns=[*self.columns, *columns])

    def to_json(self) -> str:
        """Serialize this definition to JSON."""
        return json.dumps(
            asdict(self) | {"cluster_columns": self.cluster_columns}, indent=2
        )

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        """Deserialize a definition from JSON."""
        return cls(
            **{
                name: value
                for name, value in json.loads(text).items()
                if name != "cluster_columns"
            }
        )


@dataclass(frozen=True)
class Snapshot:
    """Metadata persisted with a snapshot. Snapshot 0 represents a new, empty table and has no directory.

    Attributes:
        number: The snapshot's sequential version number.
        merged_at: The creation time, in seconds since the Unix epoch.
        buckets: The number of hash buckets.
        since: Changes below this `msg_seq` are ignored, because a reload has superseded them.
    """

    number: int = 0
    merged_at: float | None = None
    buckets: int = 1
    since: int | None = None
