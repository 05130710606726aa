"""Versioned Parquet tables with atomic multi-table commits.

A job writes its tables into a draft folder and publishes them by renaming that folder to the next
release number::

    <root>/00000001/<table>/part-*.parquet
    <root>/00000001/release.json      which releases make up each table; the job's bookmarks
    <root>/drafts/<id>/...            work in progress, or left by a run that failed

Readers therefore never see partial writes, and bookmarks are committed with the data, which makes
every job idempotent. Nothing is overwritten or deleted. A store requires a single writer at a time
and a file system with atomic folder renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from loanmill.operators.frames import union_all
from loanmill.sources.filesystem import FileSystem
from loanmill.sources.schemas import to_ddl

# Maximum number of deltas a table may accumulate before it is compacted.
MAX_PENDING_CHANGES = 10
# Broadcast threshold for the keys' estimated hash table size. Deltas whose keys exceed it are
# compacted into the base table immediately, so that no reader has to shuffle the table.
MAX_KEY_BYTES = 256 << 20
_KEY_OVERHEAD_BYTES = 64
# A base or delta is rewritten only once it is at most this many times the size of all later deltas.
_COMPACTION_RATIO = 4

_RELEASE_DIGITS = 8
_RELEASE_GLOB = "[0-9]" * _RELEASE_DIGITS
_MANIFEST = "release.json"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. The first release listed holds the base snapshot; the rest hold deltas."""

    columns: dict[str, str]
    partition_by: list[str]
    releases: list[int]
    key: str | None = None
    changed_key_bytes: int = 0


class ReleaseStore:
    """A store of sequentially numbered releases under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def folder(self, version: int) -> str:
        return f"{self.root}/{version:0{_RELEASE_DIGITS}d}"

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 if none has been published."""
        # Release numbers have no gaps, so exponential search avoids a directory listing.
        version, stride = 0, 1
        while self.files.exists(self.folder(version + stride)):
            version, stride = version + stride, 2 * stride
        while stride := stride // 2:
            if self.files.exists(self.folder(version + stride)):
                version += stride
        return self.release(version) if version else Release(self, 0, {}, {})

    def release(self, version: int) -> Release:
        """Load a release by number (time travel), provided its folders have not been expired."""
        manifest = json.loads(
            self.files.read_text(f"{self.folder(version)}/{_MANIFEST}")
        )
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self, version, tables, manifest["bookmarks"])

    def draft(self) -> Draft:
        """Start the next release from the current one."""
        return Draft(self.current())

    def pattern(self, name: str) -> str:
        """Return a glob matching a table's folder in every release, for reading appended rows."""
        return f"{self.root}/{_RELEASE_GLOB}/{name}"

    def compact(self, max_pending_changes: int = MAX_PENDING_CHANGES) -> None:
        """Compact tables whose deltas exceed the count or key size limit, to keep reads cheap."""
        draft = self.draft()
        tables_to_compact = [
            name
            for name, table in draft.tables.items()
            if len(table.releases) - 1 > max_pending_changes
            or table.changed_key_bytes > MAX_KEY_BYTES
        ]
        for name in tables_to_compact:
            draft.fold(name)
        if tables_to_compact:
            draft.publish()

    def superseded_folders(self) -> list[str]:
        """List table folders unused by the current release, for a retention policy to expire."""
        current = self.current()
        in_use = {
            (name, v) for name, table in current.tables.items() for v in table.releases
        }
        return [
            f"{self.folder(version)}/{name}"
            for version in range(1, current.number)
            for name, table in self.release(version).tables.items()
            if version in table.releases and (name, version) not in in_use
        ]


class Release:
    """A consistent snapshot of a store's tables."""

    def __init__(
        self,
        store: ReleaseStore,
        number: int,
        tables: dict[str, StoredTable],
        bookmarks: dict,
    ):
        self.store = store
        self.number = number
        self.tables = tables
        self.bookmarks = bookmarks
        self.folder = store.folder(number)

    def table(self, name: str) -> DataFrame:
        """Read a table, applying its deltas to the base snapshot by key (merge-on-read)."""
        if name not in self.tables:
            raise LookupError(
                f"Table {name} has not been published under {self.store.root}"
            )
        metadata = self.tables[name]
        if len(metadata.releases) > 1:
            return self._live(name, metadata.releases)
        df = self._read(name, metadata.releases[0], metadata.columns)
        return df.selectExpr(*metadata.columns) if metadata.partition_by else df

    def matching(self, name: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Inner join the table to ``keys_df``, which is evaluated twice.

        Parquet pages outside the key range are skipped, and the table is not shuffled unless the
        keys are too large to broadcast.
        """
        min_key, max_key, key_bytes = keys_df.agg(
            F.min(key), F.max(key), _estimate_key_bytes(key)
        ).first()
        in_range_df = self.table(name).filter(col(key).between(min_key, max_key))
        return in_range_df.join(_broadcast_if_small(keys_df, key_bytes), key)

    def appended(self, name: str) -> DataFrame:
        """Return the rows that this release added to an append-only table."""
        return self.store.spark.read.parquet(f"{self.folder}/{name}")

    def written(self, name: str) -> DataFrame:
        """Return only the rows that this release inserted or updated."""
        return self._live(name, [self.number])

    def _live(self, name: str, versions: Sequence[int]) -> DataFrame:
        df = self._newest_per_key(name, versions).filter("_deleted IS NULL")
        return df.selectExpr(*self.tables[name].columns)

    def _newest_per_key(self, name: str, versions: Sequence[int]) -> DataFrame:
        """Return the latest row or ``_deleted`` tombstone for each key across ``versions``."""
        metadata = self.tables[name]
        columns = {**metadata.columns, "_deleted": "boolean"}
        *older_dfs, latest_df = (
            self._read(name, version, columns).selectExpr("*", f"{version} AS _release")
            for version in versions
        )
        if older_dfs:
            deltas_df = union_all([*older_dfs[1:], latest_df])
            changed_keys_df = deltas_df.selectExpr(
                f"{metadata.key} AS _key", "_release AS _changed_in"
            )
            changed_keys_df = _broadcast_if_small(
                changed_keys_df, metadata.changed_key_bytes
            )
            is_superseded = expr(f"{metadata.key} = _key AND _release < _changed_in")
            latest_df = (
                union_all(older_dfs)
                .join(changed_keys_df, is_superseded, "left_anti")
                .unionByName(latest_df)
            )
        return latest_df.drop("_release")

    def _read(self, name: str, version: int, columns: dict[str, str]) -> DataFrame:
        folder = self.folder if version == self.number else self.store.folder(version)
        return self.store.spark.read.schema(to_ddl(columns)).parquet(f"{folder}/{name}")


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others cannot see until published."""

    def __init__(self, base: Release):
        super().__init__(
            base.store, base.number + 1, dict(base.tables), dict(base.bookmarks)
        )
        self.base = base
        self.folder = f"{self.store.root}/drafts/{uuid.uuid4().hex}"

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an append-only table, which is read through ``ReleaseStore.pattern``."""
        df.write.parquet(f"{self.folder}/{name}")

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        df.write.partitionBy(*partition_by).parquet(f"{self.folder}/{name}")
        self.tables[name] = StoredTable(
            dict(df.dtypes), list(partition_by), [self.number]
        )
        return self.table(name)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: str,
        deleted_keys_df: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``df`` on its unique key and delete the keys in ``deleted_keys_df``.

        Only the delta is written, regardless of table size. Returns the upserted rows as stored.
        """
        if name not in self.tables:
            return self.replace(name, df, partition_by)
        if deleted_keys_df is not None:
            tombstones_df = deleted_keys_df.selectExpr(key, "true AS _deleted")
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        metadata = self.tables[name]
        self._write_on_top(name, df, metadata.releases)
        (key_bytes,) = (
            self._read(name, self.number, metadata.columns)
            .agg(_estimate_key_bytes(key))
            .first()
        )
        self.tables[name] = replace(
            self.tables[name],
            key=key,
            changed_key_bytes=metadata.changed_key_bytes + key_bytes,
        )
        return self.written(name)

    def fold(self, name: str) -> None:
        """Compact a table's newest releases into one, skipping much larger older ones if possible."""
        metadata = self.tables[name]
        sizes = [
            self.store.files.size(f"{self.store.folder(v)}/{name}")
            for v in metadata.releases
        ]
        num_retained = 0
        while num_retained < len(sizes) - 2 and sizes[
            num_retained
        ] > _COMPACTION_RATIO * sum(sizes[num_retained + 1 :]):
            num_retained += 1
        if num_retained and metadata.changed_key_bytes <= MAX_KEY_BYTES:
            compacted_df = self._newest_per_key(name, metadata.releases[num_retained:])
            self._write_on_top(name, compacted_df, metadata.releases[:num_retained])
        else:
            self.replace(name, self.table(name), metadata.partition_by)

    def withdraw(self, names: Iterable[str]) -> None:
        """Drop tables from this release without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def publish(self, **bookmarks) -> Release:
        """Atomically commit the draft and the job's bookmarks as the current release."""
        bookmarks = {**self.bookmarks, **bookmarks}
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"tables": tables, "bookmarks": bookmarks})
        self.store.files.write_text(f"{self.folder}/{_MANIFEST}", manifest)
        self.store.files.rename(self.folder, self.store.folder(self.number))
        return Release(self.store, self.number, self.tables, bookmarks)

    def _write_on_top(
        self, name: str, df: DataFrame, prior_versions: Sequence[int]
    ) -> None:
        metadata = self.tables[name]
        df.write.partitionBy(*metadata.partition_by).parquet(f"{self.folder}/{name}")
        self.tables[name] = replace(metadata, releases=[*prior_versions, self.number])


def _estimate_key_bytes(key: str) -> Column:
    return expr(
        f"coalesce(sum(octet_length(string({key})) + {_KEY_OVERHEAD_BYTES}), 0)"
    )


def _broadcast_if_small(keys_df: DataFrame, key_bytes: int) -> DataFrame:
    return broadcast(keys_df) if 0 < key_bytes <= MAX_KEY_BYTES else keys_df
