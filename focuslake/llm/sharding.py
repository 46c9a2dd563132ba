"""Reshard a corpus with minimal data movement.

A shard is a list of Parquet files tracked in a manifest. Resharding solves a minimum-cost flow over
the old sizes and new capacities, maps each resulting transfer to a block of consecutive rows, and
rewrites only the files split by a block boundary. Text is never shuffled. The plan holds one entry
per file and per transfer, never one per row.
"""

import json
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from focuslake.llm.steps import create_local_dataframe, checkpoint_step
from focuslake.llm.transfers import Transfer, plan_transfers
from focuslake.sources.files import Location, unique_name

_ROWS_PER_CHUNK = 256


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


class _FileBlock(NamedTuple):
    """A range of rows in a file, from a byte offset to the start of the file's next block."""

    path: str
    offset: int
    shard: int


def row_size(text: Column) -> Column:
    """Return the row size in bytes: the UTF-8 text length (0 if null) plus 8 for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _with_row_metadata(scan_df: DataFrame) -> DataFrame:
    """Add ``path``, ``row`` and ``size``, nesting the data in ``doc`` to avoid name collisions."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row"),
        row_size(F.col("text")).alias("size"),
        F.struct("*").alias("doc"),
    )


def _measure_files(scan_df: DataFrame) -> list[tuple[str, int, int]]:
    file_stats_df = (
        _with_row_metadata(scan_df).groupBy("path").agg(F.count("*"), F.sum("size"))
    )
    return sorted(map(tuple, file_stats_df.collect()))


@dataclass(frozen=True)
class ShardSet:
    """Sharded Parquet files with a ``text`` column, listed in each shard's read order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> "ShardSet":
        """Create one shard per file of a plain Parquet table.

        Files are ordered largest first, because reducing the shard count keeps the lowest ids.
        """
        scan_df = spark.read.parquet(path)
        files = sorted(_measure_files(scan_df), key=lambda file: -file[2])
        return cls(
            spark, scan_df.schema, [ShardFile(n, *file) for n, file in enumerate(files)]
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "ShardSet":
        """Load a shard set from the manifest that ``reshard`` wrote to ``directory``."""
        manifest = json.loads(
            (Location(spark, directory) / "manifest.json").read_text()
        )
        files = [ShardFile(**file) for file in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> dict[int, int]:
        sizes = defaultdict(int)
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sizes)

    def rows(self) -> DataFrame:
        """Return each row as a ``doc`` struct with ``size``, ``shard`` and contiguous ``slot``."""
        row_counts, offsets = defaultdict(int), []
        for file in self.files:
            offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        return (
            self._scan(file.path for file in self.files)
            .join(
                create_local_dataframe(
                    self.spark, offsets, "path string, shard int, first long"
                ),
                "path",
            )
            .select(
                "doc", "size", "shard", (F.col("first") + F.col("row")).alias("slot")
            )
        )

    def reshard(
        self,
        capacities: Sequence[int],
        output_dir: str,
        zones: Mapping[int, str] | None = None,
    ) -> "ShardSet":
        """Redistribute rows into one shard per capacity, moving as few bytes as possible.

        New files and the manifest are written to ``output_dir``. The manifest is written last, so
        an interrupted run can be retried. Existing files are never modified, and unsplit files
        remain part of the result.

        Rows are assigned by their byte midpoint, so each split is off by at most half a row, and a
        shard can be empty if there are too few rows. Assignment is purely positional: nulls,
        duplicate texts, duplicate rows and extra columns are preserved. An empty table produces a
        shard set with no files.
        """
        manifest = Location(self.spark, output_dir) / "manifest.json"
        if manifest.exists():
            raise FileExistsError(f"{output_dir} already holds shards")
        blocks = self._blocks(plan_transfers(self.sizes(), capacities, zones))
        files = [
            file._replace(shard=blocks[file.path][0].shard)
            for file in self.files
            if len(blocks[file.path]) == 1
        ]
        if to_rewrite := [
            block for parts in blocks.values() if len(parts) > 1 for block in parts
        ]:
            files += self._rewrite(to_rewrite, f"{output_dir}/{unique_name()}")
        files.sort(key=lambda file: file.shard)
        entries = [file._asdict() for file in files]
        manifest.create_text(
            json.dumps({"schema": self.schema.jsonValue(), "files": entries})
        )
        return ShardSet(self.spark, self.schema, files)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        """Read files, decoding and escaping paths because Spark reports URIs but expects globs."""
        patterns = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
        return _with_row_metadata(
            self.spark.read.schema(self.schema).parquet(*patterns)
        )

    def _blocks(self, transfers: list[Transfer]) -> dict[str, list[_FileBlock]]:
        """Map each old shard's transfers to file blocks, starting with the bytes it retains."""
        pending = defaultdict(deque)
        blocks = defaultdict(list)
        for old_shard, new_shard, size in sorted(
            transfers, key=lambda t: t.old_shard != t.new_shard
        ):
            pending[old_shard].append((new_shard, size))
        for file in self.files:
            offset = 0
            while offset < file.size:
                shard, size = pending[file.shard].popleft()
                blocks[file.path].append(_FileBlock(file.path, offset, shard))
                offset += size
                if offset > file.size:
                    pending[file.shard].appendleft((shard, offset - file.size))
        return blocks

    def _rewrite(self, blocks: list[_FileBlock], output_dir: str) -> list[ShardFile]:
        rows_df = self._scan(sorted({block.path for block in blocks}))
        blocks_df = create_local_dataframe(
            self.spark, blocks, "path string, offset long, shard int"
        )
        partition_col = "shard"
        while partition_col in map(str.lower, self.schema.names):
            partition_col += "_"
        (
            rows_df.join(_resolve_row_ranges(rows_df, blocks_df), "path")
            .filter(
                (F.col("row") >= F.col("first_row")) & (F.col("row") < F.col("end_row"))
            )
            .select("doc.*", F.col("shard").alias(partition_col))
            .write.partitionBy(partition_col)
            .parquet(output_dir)
        )
        output_df = self.spark.read.schema(self.schema).parquet(
            output_dir, recursiveFileLookup=True
        )
        return [
            ShardFile(int(path.split("/")[-2].partition("=")[2]), path, row_count, size)
            for path, row_count, size in _measure_files(output_df)
        ]


def _resolve_row_ranges(rows_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Convert block byte offsets to row ranges ``[first_row, end_row)``.

    Per-chunk byte totals locate the chunk containing each offset. Row-level running sums are
    computed only for those chunks, so no task has to sort a whole file.
    """
    chunk_id = F.floor(F.col("row") / _ROWS_PER_CHUNK).alias("stretch")
    sizes_df = checkpoint_step(rows_df.select("path", chunk_id, "row", "size"))
    chunks_df = (
        sizes_df.groupBy("path", "stretch")
        .agg(F.sum("size").alias("bytes"))
        .withColumn(
            "end", F.sum("bytes").over(Window.partitionBy("path").orderBy("stretch"))
        )
        .withColumn("start", F.col("end") - F.col("bytes"))
    )
    boundary_chunks_df = chunks_df.join(blocks_df, "path").filter(
        "start <= offset and offset < end"
    )
    running_size = F.sum("size").over(
        Window.partitionBy("path", "offset").orderBy("row")
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    next_block_start = F.lead("first_row", default=2**62).over(file_window)
    return checkpoint_step(
        sizes_df.join(boundary_chunks_df, ["path", "stretch"])
        .withColumn(
            "is_before",
            F.col("start") + running_size - F.col("size") / 2 < F.col("offset"),
        )
        .groupBy("path", "offset", "shard")
        .agg((F.min("row") + F.count_if("is_before")).alias("first_row"))
        .select("path", "shard", "first_row", next_block_start.alias("end_row"))
    )
