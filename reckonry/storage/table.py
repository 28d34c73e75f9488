"""Parquet tables with atomic commits: a staged write followed by a manifest swap.

Spark writes each batch to a new folder. Only then is ``current.json``, the manifest of active
folders, replaced. An interrupted run therefore leaves the table unchanged. Concurrent writers are
not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reckonry.errors import ConcurrentWrite, ReckonryError
from reckonry.functions.expressions import is_in
from reckonry.operators.groups import KeySet, anti_join_stored, union_by_name
from reckonry.sources.schemas import get_column_types, to_ddl, validate_schema
from reckonry.storage.folders import Folder

CommitMetadata = Mapping[str, Any]
DatePredicate = Callable[[date | None], bool]

_MANIFEST_FILE = "current.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FEW_DATES_THRESHOLD = 2


@dataclass(frozen=True)
class TableLayout:
    """A table's primary key, and how its rows are replaced: by date or by merge key.

    ``partitioned`` tables have one partition per date. ``derived_from`` is the SQL expression for
    the date if it is not a table column. Among rows sharing the merge key ``merged_on``, readers
    see those that rank first by ``precedence``, with ties going to the latest batch.

    A table that ``has_few_dates``, such as a monthly one, is loaded without repartitioning by
    date: each task writes at most one file per date.
    """

    key: tuple[str, ...]
    date_column: str | None = None
    partitioned: bool = False
    derived_from: str | None = None
    merged_on: tuple[str, ...] = ()
    precedence: str = ""
    has_few_dates: bool = False


@dataclass(frozen=True)
class _Manifest:
    batch: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


def _parse_batch_id(folder: str) -> int:
    return int(folder.removeprefix("_batch=").split("-")[0])


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rsplit("=", 1)[1]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class Table:
    """A stored table. Writers may commit metadata, such as a watermark, by passing ``notes``."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = Folder(spark, path)

    @property
    def batch(self) -> int:
        """The ID of the latest committed batch, or 0 before the first commit."""
        return self._load().batch

    @property
    def exists(self) -> bool:
        return self._folder.has(_MANIFEST_FILE)

    @property
    def notes(self) -> dict:
        return self._load().notes

    @property
    def dates(self) -> list[date]:
        """The partition dates of a partitioned table, in ascending order."""
        return sorted(
            {_parse_partition_date(folder) for folder in self._load().folders} - {None}
        )

    def read(
        self,
        date_filter: DatePredicate | None = None,
        keys: KeySet | None = None,
        after_batch: int = 0,
    ) -> DataFrame:
        """Read rows, optionally filtered by date, key or batch. Pruned folders are not listed."""
        manifest = self._load_written()
        folders = [
            folder
            for folder in manifest.folders
            if _parse_batch_id(folder) > after_batch
            and (not date_filter or date_filter(_parse_partition_date(folder)))
        ]
        return self._merge(manifest, folders, keys)

    def read_unmerged(self) -> DataFrame:
        """Read all rows without a shuffle, including superseded ones not yet removed by `fold`."""
        manifest = self._load_written()
        return self._scan(manifest, manifest.folders).selectExpr(*manifest.columns)

    def overwrite(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        new_columns: Collection[str] = (),
    ) -> None:
        """Overwrite the whole table. The schema must match, except for ``new_columns``."""
        manifest = replace(
            self._load_for(df.drop(*new_columns)), columns=get_column_types(df.schema)
        )
        self._write(
            manifest,
            df,
            manifest.folders,
            notes,
            many_dates=not self.layout.has_few_dates,
        )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows. Only the initial load spans enough dates to justify repartitioning."""
        manifest = self._load_for(df)
        many_dates = not (manifest.folders or self.layout.has_few_dates)
        self._write(manifest, df, (), notes, many_dates)

    def insert_new(self, df: DataFrame) -> None:
        """Append rows whose key is not yet in the table. Existing rows are never rewritten."""
        self.append(
            anti_join_stored(df, self.read(), self.layout.key) if self.exists else df
        )

    def upsert(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Upsert one row per key. Only these rows are written; versions are merged on read."""
        if not self.layout.merged_on:
            raise ReckonryError(f"{self.path} is not laid out to be merged")
        self.append(df, notes)

    def replace_keys(self, df: DataFrame, keys: KeySet) -> None:
        """Replace all rows for the given keys, deleting keys that have no rows in ``df``."""
        manifest = self._load_for(df)
        if manifest.folders:
            df = union_by_name(df, keys.rows.selectExpr("*", "true AS _is_cleared"))
        self._write(manifest, df, ())

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[date | None],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace all rows for the given dates, deleting dates that have no rows in ``df``."""
        manifest, dates = self._load_for(df), set(dates)
        replaced_folders = manifest.folders
        if self.layout.partitioned:
            replaced_folders = [
                folder
                for folder in replaced_folders
                if _parse_partition_date(folder) in dates
            ]
        elif replaced_folders:
            other_dates_filter = (
                f"{is_in(self.layout.date_column, sorted(dates))} IS NOT TRUE"
            )
            df = (
                self._merge(manifest, replaced_folders)
                .filter(other_dates_filter)
                .unionByName(df)
            )
        self._write(
            manifest,
            df,
            replaced_folders,
            notes,
            many_dates=len(dates) > _FEW_DATES_THRESHOLD,
        )

    def drop_dates(
        self, dates: Collection[date], notes: CommitMetadata | None = None
    ) -> None:
        """Drop date partitions from a partitioned table in a metadata-only commit."""
        manifest, dates = self._load(), set(dates)
        if dropped_folders := [
            folder
            for folder in manifest.folders
            if _parse_partition_date(folder) in dates
        ]:
            self._commit(manifest, [], dropped_folders, notes)

    def fold(self) -> None:
        """Compact the batches since the last compaction; for upsert tables, merge all batches."""
        manifest = self._load()
        last_compacted_batch = (
            0 if self.layout.merged_on else manifest.notes.get("folded", 0)
        )
        folders = [
            folder
            for folder in manifest.folders
            if _parse_batch_id(folder) > last_compacted_batch
        ]
        if self.layout.partitioned:
            batches_per_date = Counter(map(_parse_partition_date, folders))
            folders = [
                folder
                for folder in folders
                if batches_per_date[_parse_partition_date(folder)] > 1
            ]
        if len(folders) > 1:
            notes = {"folded": manifest.batch + 1}
            self._write(
                manifest,
                self._merge(manifest, folders),
                folders,
                notes,
                many_dates=True,
            )

    def release(self) -> list[str]:
        """Delete unreferenced folders written by this run, and return those left by earlier runs.

        DataFrames read before the last write may still depend on these folders.
        """
        pattern = "_batch=*/*=*" if self.layout.partitioned else "_batch=*"
        all_folders = (
            path[path.rindex("_batch=") :] for path in self._folder.matches(pattern)
        )
        unreferenced = sorted(set(all_folders).difference(self._load().folders))
        return [
            f"{self.path}/{name}"
            for name in unreferenced
            if not self._folder.remove_own(name)
        ]

    def _load(self) -> _Manifest:
        return _Manifest(
            **json.loads(
                self._folder.read_text(_MANIFEST_FILE) if self.exists else "{}"
            )
        )

    def _load_written(self) -> _Manifest:
        if not (manifest := self._load()).batch:
            raise ReckonryError(f"{self.path} has not been written yet")
        return manifest

    def _load_for(self, df: DataFrame) -> _Manifest:
        """Load the manifest and validate ``df`` against its schema, if the table exists."""
        manifest = self._load()
        if not manifest.batch:
            return replace(manifest, columns=get_column_types(df.schema))
        validate_schema(self.path, df.schema, manifest.columns)
        return manifest

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        internal_columns = {"_batch": "string", "_is_cleared": "boolean"}
        if self.layout.derived_from:
            internal_columns[self.layout.date_column] = "date"
        reader = self.spark.read.schema(to_ddl(manifest.columns | internal_columns))
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _merge(
        self, manifest: _Manifest, folders: list[str], keys: KeySet | None = None
    ) -> DataFrame:
        df = self._scan(manifest, folders)
        layout = self.layout
        df = keys.pick(df) if keys else df
        if layout.merged_on and len(folders) > 1:
            order_by = ", ".join(filter(None, [layout.precedence, "_batch DESC"]))
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(layout.merged_on)} ORDER BY {order_by})"
            top_ranked_df = df.selectExpr("*", f"{rank_expr} AS _place").filter(
                "_place = 1"
            )
            df = top_ranked_df.filter("_is_cleared IS NULL")
        return df.selectExpr(*manifest.columns)

    def _write(
        self,
        manifest: _Manifest,
        df: DataFrame,
        replaced_folders: Iterable[str],
        notes: CommitMetadata | None = None,
        many_dates: bool = False,
    ) -> None:
        layout = self.layout
        partition_columns = [layout.date_column] if layout.partitioned else []
        if layout.derived_from:
            df = df.selectExpr("*", f"{layout.derived_from} AS {layout.date_column}")
        if partition_columns and many_dates:
            # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
            df = df.hint("rebalance", *partition_columns)
        batch_dir = self._folder.new_name(f"_batch={manifest.batch + 1:09d}-")
        df.write.partitionBy(partition_columns).parquet(f"{self.path}/{batch_dir}")
        added = (
            [f"{batch_dir}/{day}" for day in self._folder.names(batch_dir)]
            if partition_columns
            else [batch_dir]
        )
        self._commit(manifest, added, replaced_folders, notes)

    def _commit(
        self,
        manifest: _Manifest,
        added: list[str],
        removed: Iterable[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        if self.batch != manifest.batch:
            raise ConcurrentWrite(
                f"{self.path} changed during this write; run the job again"
            )
        folders = sorted(set(manifest.folders).difference(removed)) + added
        new_manifest = _Manifest(
            manifest.batch + 1,
            manifest.columns,
            folders,
            manifest.notes | (notes or {}),
        )
        self._folder.replace_text(_MANIFEST_FILE, json.dumps(asdict(new_manifest)))
