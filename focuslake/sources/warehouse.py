"""A Parquet warehouse with atomic multi-table commits.

Overwriting Parquet in place is not atomic, so every change is written to a new directory. A small
numbered commit file then lists each table's directories, and readers use the latest commit. A run
that fails before committing has no visible effect. Concurrency control is optimistic: if two
writers start from the same commit, only one succeeds.

Small changes are written incrementally as appends, date partition overwrites or patches by key.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from focuslake.operators.relational import (
    replace_rows,
    anti_join_keys,
    skew_join,
    union_all,
)
from focuslake.sources.buckets import read_bucketed_table, write_bucketed_table
from focuslake.sources.files import PARQUET_CODEC, Location, unique_name

# Compaction threshold for the number of appended directories, or patches, in a table.
MAX_FOLDERS = 8
# Spark broadcasts the keys of patches up to this size. Larger patches use a key filter.
_SMALL_PATCH_BYTES = 1 << 22
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WarehouseError(RuntimeError):
    """Raised for a missing table, a schema or partitioning mismatch, or a conflicting run."""


def rebalance_for_write(df: DataFrame, by_day: str | None = None) -> DataFrame:
    """Rebalance for well-sized files by coalescing small partitions and splitting skewed ones."""
    return df.hint("rebalance", by_day) if by_day else df.hint("rebalance")


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames as of one commit. ``marks`` tracks job progress."""

    def __init__(self, root: Location, state: dict):
        self.spark = root.spark
        self.marks: dict = state["marks"]
        self._root = root
        self._tables: dict[str, dict] = state["tables"]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._read(name, self.folders(name))
            is_patched = "patches" in self._tables[name]
            self._opened[name] = self._with_patches(name, df) if is_patched else df
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        return self[name] if name in self else default

    def folders(self, name: str) -> list[str]:
        return list(self._entry(name)["folders"])

    def day_folders(self, name: str) -> dict[date | None, str]:
        """Map each date to its partition directory in a date-partitioned table."""
        metadata = self._entry(name)
        if metadata["day_column"] is None:
            raise WarehouseError(f"{name} is not stored by day")
        partition_dirs = {
            folder.rpartition("=")[2]: folder for folder in metadata["folders"]
        }
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value): folder
            for value, folder in partition_dirs.items()
        }

    def read_days(self, name: str, dates: Iterable[date | None]) -> DataFrame:
        """Read the given date partitions without listing files in the other partitions."""
        partition_dirs = self.day_folders(name)
        return self._read(
            name, [partition_dirs[day] for day in dates if day in partition_dirs]
        )

    def unused_folders(self) -> Iterator[str]:
        """Yield table directories not referenced by this commit, for a retention job to delete."""
        for name, metadata in self._tables.items():
            folders = metadata["folders"] + metadata.get("patches", {}).get(
                "folders", []
            )
            referenced_versions = {folder.split("/")[1] for folder in folders}
            for version in (self._root / name).names():
                if (
                    version.startswith("version=")
                    and version not in referenced_versions
                ):
                    yield f"{self._root}/{name}/{version}"

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise WarehouseError(f"{self._root} has no table {name}")
        return self._tables[name]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        metadata = self._tables[name]
        schema = StructType.fromDDL(metadata["schema"])
        if not folders:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*columns).limit(0)
        if bucket_spec := metadata.get("buckets"):
            versions = [folder.split("/")[1] for folder in folders]
            return read_bucketed_table(
                self.spark, (self._root / name).uri(), versions, schema, *bucket_spec
            )
        reader = self.spark.read.schema(schema)
        if metadata["day_column"]:
            reader = reader.option("basePath", f"{self._root}/{name}")
        return reader.parquet(*self._paths(folders)).selectExpr(*schema.names)

    def _paths(self, folders: Sequence[str]) -> list[str]:
        """Resolve directories against the warehouse root.

        Attached directories are absolute URIs. The rest are relative, so a warehouse can be moved.
        """
        return [
            folder if ":" in folder else f"{self._root}/{folder}" for folder in folders
        ]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(Location(self.spark, path).size() for path in self._paths(folders))

    def _with_patches(self, name: str, df: DataFrame) -> DataFrame:
        patches = self._tables[name]["patches"]
        latest_patches = self._newest_patches(name)
        keys = latest_patches.filter("_present is null").select(patches["key"])
        upserts = latest_patches.filter("_present").select(df.columns)
        if self._size(patches["folders"]) <= _SMALL_PATCH_BYTES:
            return replace_rows(df, keys, upserts)
        return anti_join_keys(df, keys).unionByName(upserts)

    def _newest_patches(self, name: str) -> DataFrame:
        """Return the ``_present`` patch rows and tombstones not superseded by a later tombstone."""
        schema_ddl = self._tables[name]["schema"]
        patches = self._tables[name]["patches"]
        schema = (
            StructType.fromDDL(schema_ddl)
            .add("_present", "boolean")
            .add("_patch", "long")
        )
        df = self.spark.read.schema(schema).parquet(*self._paths(patches["folders"]))
        if len(patches["folders"]) == 1:
            return df
        tombstones = df.filter("_present is null").groupBy(patches["key"])
        joined = skew_join(
            df, tombstones.agg(F.max("_patch").alias("_last")), patches["key"], "left"
        )
        return joined.filter("_last is null or _patch >= _last").select(df.columns)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them after the commit.

    ``by_id`` names a unique column to bucket the table by, so that joining a batch on it never
    shuffles the table. A new table gets one bucket per shuffle partition.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        by_day: str | None = None,
        by_id: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self._define(name, df, by_day, by_id)
        self._update(name, folders=self._write(name, df))
        return self[name]

    def append(self, name: str, df: DataFrame, by_id: str | None = None) -> DataFrame:
        """Append ``df`` to the table and return only the newly stored rows."""
        self._require_shape(name, df, None, by_id)
        if patches := self._tables[name].get("patches"):
            return self.patch(name, df.select(patches["key"]).limit(0), df)
        if len(self.folders(name)) >= MAX_FOLDERS:
            self._merge_small_folders(name)
        new_folders = self._write(name, df)
        self._update(name, folders=self.folders(name) + new_folders)
        return self._read(name, new_folders)

    def replace_days(
        self, name: str, df: DataFrame, by_day: str, dates: Iterable[date | None]
    ) -> None:
        """Overwrite the given date partitions.

        All rows in ``df`` must belong to those partitions. Partitions with no new rows are emptied.
        """
        self._require_shape(name, df, by_day)
        retained_partitions = self.day_folders(name)
        for day in dates:
            retained_partitions.pop(day, None)
        self._update(
            name, folders=[*retained_partitions.values(), *self._write(name, df)]
        )

    def patch(self, name: str, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Replace all rows matching ``keys`` with ``df`` and return the newly stored rows.

        Only the changes are written (merge-on-read). Patches are merged as they accumulate, and
        compacted into the base table once they reach a quarter of its size.
        """
        if name not in self:
            return self.replace(name, df)
        self._require_shape(name, df, None)
        empty_patches = {"key": keys.columns, "count": 0, "folders": []}
        if self._tables[name].get("patches", empty_patches)["key"] != keys.columns:
            self.compact(name)
        self._merge_patches(name)
        patches = self._tables[name].get("patches", empty_patches)
        patch_rows = union_all(
            [df.withColumn("_present", F.lit(True)), keys.distinct()]
        )
        new_folders = self._write(
            name, patch_rows.withColumn("_patch", F.lit(patches["count"]).cast("long"))
        )
        metadata_updates = {
            "count": patches["count"] + 1,
            "folders": patches["folders"] + new_folders,
        }
        self._update(name, patches=patches | metadata_updates)
        stored_patch = self.spark.read.schema(patch_rows.schema).parquet(
            f"{self._root}/{new_folders[0]}"
        )
        return stored_patch.filter("_present").drop("_present")

    def compact(self, name: str) -> None:
        """Rewrite the entire table into well-sized files."""
        metadata = self._entry(name)
        by_day, (by_id, _) = metadata["day_column"], metadata.get("buckets") or (
            None,
            None,
        )
        self.replace(
            name,
            self[name] if by_id else rebalance_for_write(self[name], by_day),
            by_day,
            by_id,
        )

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet data as a table. Its files are never copied or modified."""
        self._define(name, self.spark.read.schema(schema).parquet(path))
        self._update(name, folders=[Location(self.spark, path).uri()])

    def clear(self, name: str) -> None:
        """Truncate the table if it exists."""
        if name in self:
            self._tables[name].pop("patches", None)
            self._update(name, folders=[])

    def _merge_small_folders(self, name: str) -> None:
        """Compact the table's smallest directories.

        After the first two, a directory is included only if it is no larger than all smaller ones
        combined, which limits write amplification.
        """
        folders_by_size = sorted(
            (self._size([folder]), folder) for folder in self.folders(name)
        )
        (sizes, folders), num_to_merge = zip(*folders_by_size), 2
        while num_to_merge < len(folders) and sizes[num_to_merge] <= sum(
            sizes[:num_to_merge]
        ):
            num_to_merge += 1
        merged_folders = self._write(
            name, rebalance_for_write(self._read(name, folders[:num_to_merge]))
        )
        self._update(name, folders=[*folders[num_to_merge:], *merged_folders])

    def _merge_patches(self, name: str) -> None:
        patches = self._tables[name].get("patches")
        if not patches:
            return
        patch_bytes = self._size(patches["folders"])
        at_folder_limit = len(patches["folders"]) >= MAX_FOLDERS
        if (
            at_folder_limit or patch_bytes > _SMALL_PATCH_BYTES
        ) and 4 * patch_bytes >= self._size(self.folders(name)):
            self.compact(name)
        elif at_folder_limit:
            merged_folders = self._write(
                name, rebalance_for_write(self._newest_patches(name))
            )
            self._update(name, patches=patches | {"folders": merged_folders})

    def _write(self, name: str, df: DataFrame) -> list[str]:
        metadata = self._tables[name]
        folder = f"{name}/version={unique_name()}"
        target = self._root / folder
        by_day = metadata["day_column"]
        if bucket_spec := metadata.get("buckets"):
            write_bucketed_table(df, target.uri(), *bucket_spec)
        else:
            df.write.parquet(target.path, partitionBy=by_day, compression=PARQUET_CODEC)
        return (
            [f"{folder}/{partition}" for partition in target.names()]
            if by_day
            else [folder]
        )

    def _define(
        self,
        name: str,
        df: DataFrame,
        by_day: str | None = None,
        by_id: str | None = None,
    ) -> None:
        bucket_spec = by_id and [
            by_id,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        ]
        layout = {"day_column": by_day, "buckets": bucket_spec, "folders": []}
        self._tables[name] = {"schema": df.schema.simpleString(), **layout}

    def _update(self, name: str, **changes: object) -> None:
        self._tables[name].update(changes)
        self._opened.pop(name, None)

    def _require_shape(
        self, name: str, df: DataFrame, by_day: str | None, by_id: str | None = None
    ) -> None:
        if name not in self:
            self._define(name, df, by_day, by_id)
        metadata = self._tables[name]
        schema = df.schema.simpleString()
        if metadata["schema"] != schema:
            raise WarehouseError(
                f"the schema of {name} changed from {metadata['schema']} to {schema}"
            )
        if metadata["day_column"] != by_day:
            raise WarehouseError(
                f"{name} is stored by {metadata['day_column']}, not by {by_day}"
            )


class Warehouse:
    """A collection of tables under one root directory, supporting one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.root, json.loads(self._state(self._latest_commit())))

    def table(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and atomically commit its writes if the block succeeds."""
        base_commit = self._latest_commit()
        base_state_json = self._state(base_commit)
        state = json.loads(base_state_json)
        yield Transaction(self.root, state)
        if state == json.loads(base_state_json):
            return
        staging_path = self.root / f"_commits/_{unique_name()}"
        staging_path.create_text(json.dumps(state, indent=1))
        try:
            staging_path.move_to(self._commit_file(base_commit + 1))
        except FileExistsError:
            raise WarehouseError(
                f"another run changed {self.root} meanwhile; run again"
            ) from None

    @contextmanager
    def exclusive_run(
        self, lease: timedelta = timedelta(hours=12), take_over: bool = False
    ) -> Iterator[None]:
        """Hold the run lock for the duration of the block, failing if another run holds it.

        A killed run keeps the lock until its lease expires or a run starts with ``take_over``.
        """
        now = datetime.now(UTC)
        lock = {"run": unique_name(), "until": (now + lease).isoformat()}
        with self.transaction() as txn:
            existing_lock = txn.marks.get("running")
            if (
                existing_lock
                and not take_over
                and datetime.fromisoformat(existing_lock["until"]) > now
            ):
                raise WarehouseError(
                    f"run {existing_lock['run']} holds {self.root} until {existing_lock['until']}"
                )
            txn.marks["running"] = lock
        try:
            yield
        finally:
            with self.transaction() as txn:
                if txn.marks.get("running") == lock:
                    del txn.marks["running"]

    def _commit_file(self, commit_number: int) -> Location:
        return self.root / f"_commits/{commit_number:010d}.json"

    def _latest_commit(self) -> int:
        """Find the latest commit by exponential search. Commit numbers are contiguous from 1."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 16
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._commit_file(n).exists()
        )

    def _state(self, commit_number: int) -> str:
        return (
            self._commit_file(commit_number).read_text()
            if commit_number
            else '{"tables": {}, "marks": {}}'
        )
