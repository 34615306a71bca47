"""Partition a corpus into shards, minimizing the size of the largest shard.

Identical texts form a group that is never split. Groups are sorted by the digest of their text,
which also randomizes the corpus order, and each shard is a contiguous range of groups. Binary
search finds the smallest shard capacity for which a greedy pass succeeds.

A greedy pass only needs to look up the groups at certain byte offsets. It therefore first runs as
if the corpus could be split at any offset, fetches the groups around the resulting boundaries, and
repeats until every boundary falls between actual groups. The result is exact, and only the groups
near the boundaries are collected to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from forecourt.llm.frames import join_lookup, temp_column_name
from forecourt.scratch import job_scratch, materialize

ROW_OVERHEAD_BYTES = 8
CELL_DIGITS = 3
LANES = 256


class _GroupLayout:
    """Byte ranges of the sorted groups, fetched to the driver on demand."""

    def __init__(self, groups: DataFrame, num_neighbours: int):
        self.groups = groups.withColumn("cell", substring("digest", 1, CELL_DIGITS))
        cell_stats = sorted(
            self.groups.groupBy("cell").agg(F.sum("size"), F.count("*")).collect()
        )
        self.cells = [prefix for prefix, _, _ in cell_stats]
        self.cell_starts = [0, *accumulate(size for _, size, _ in cell_stats)]
        self.total = self.cell_starts[-1]
        avg_sizes = sorted(size // count for _, size, count in cell_stats)
        self.margin = (
            num_neighbours * avg_sizes[len(avg_sizes) // 2] if avg_sizes else 0
        )
        self.known: dict[int, tuple[int, str]] = {}
        self.starts: list[int] = []

    def fetch(self, positions: Sequence[int]) -> None:
        """Collect and cache the groups within ``margin`` bytes of each position."""
        ranges = []
        for position in positions:
            low, high = max(position - self.margin, 0), min(
                position + self.margin, self.total - 1
            )
            first_cell, last_cell = (
                bisect_right(self.cell_starts, bound) - 1 for bound in (low, high)
            )
            for cell_idx in range(first_cell, last_cell + 1):
                ranges.append(
                    (self.cells[cell_idx], self.cell_starts[cell_idx], low, high)
                )
        spark = self.groups.sparkSession
        ranges = spark.createDataFrame(
            ranges, "cell string, base long, low long, high long"
        )
        cell_window = Window.partitionBy("cell", "low", "high").orderBy("digest")
        nearby_groups = (
            self.groups.join(broadcast(ranges.distinct()), "cell")
            .withColumn("stop", col("base") + F.sum("size").over(cell_window))
            .filter("stop > low AND stop - size <= high")
        )
        self.known |= {
            row.stop - row.size: (row.stop, row.digest)
            for row in nearby_groups.collect()
        }
        self.starts = sorted(self.known)

    def around(self, position: int) -> tuple[int, int]:
        """Return (start, stop) of the group at ``position``, or an empty range if none is cached."""
        if idx := bisect_right(self.starts, position):
            start = self.starts[idx - 1]
            if position < (stop := self.known[start][0]):
                return start, stop
        return position, position

    def furthest_stop(self, start: int, capacity: int) -> int:
        """Return the end offset of a full shard. A group larger than ``capacity`` gets its own shard."""
        return max(
            self.around(min(start + capacity, self.total))[0], self.around(start)[1]
        )

    def earliest_start(self, stop: int, capacity: int) -> int:
        group_start, group_stop = self.around(position := max(stop - capacity, 0))
        return min(
            group_start if group_start == position else group_stop,
            self.around(max(stop - 1, 0))[0],
        )

    def fits(self, num_shards: int, capacity: int) -> bool:
        position = 0
        for _ in range(num_shards):
            position = self.furthest_stop(position, capacity)
        return position == self.total

    def cuts(self, num_shards: int) -> list[int]:
        """Return the boundary offsets closest to an even split that respect the minimal capacity."""
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self.fits(num_shards, size)
        )
        earliest_starts = [self.total]
        for _ in range(num_shards - 1):
            earliest_starts.append(self.earliest_start(earliest_starts[-1], capacity))
        boundaries = [0]
        for remaining in range(num_shards - 1, 0, -1):
            start = boundaries[-1]
            target = start + (self.total - start) // (remaining + 1)
            nearest = min(
                self.around(target), key=lambda position: abs(position - target)
            )
            lower_bound = max(earliest_starts[remaining], self.around(start)[1])
            boundaries.append(
                min(max(nearest, lower_bound), self.furthest_stop(start, capacity))
            )
        return [boundary for boundary in boundaries[1:] if boundary < self.total]


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _row_size() -> Column:
    return octet_length(_text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _find_shard_boundaries(
    docs: DataFrame, num_shards: int, num_neighbours: int
) -> list[str]:
    """Return the starting digest of every shard except the first."""
    with job_scratch(docs.sparkSession):
        groups = docs.groupBy(md5(_text_or_empty()).alias("digest")).agg(
            F.sum(_row_size()).alias("size")
        )
        layout = _GroupLayout(materialize(groups), num_neighbours)
        while unresolved := [
            boundary
            for boundary in layout.cuts(num_shards)
            if boundary not in layout.known
        ]:
            layout.fetch(unresolved)
        return [layout.known[boundary][1] for boundary in layout.cuts(num_shards)]


def assign_shards(
    docs: DataFrame, num_shards: int, num_neighbours: int = 500
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot``, a gapless zero-based index in it.

    ``size`` is the text's length in UTF-8 bytes plus 8. A group that exceeds the other shards'
    capacity gets its own shard, and the rest stay balanced. Slots are ordered by a hash of the id,
    which spreads out duplicates and lets multiple tasks number one shard in parallel. About
    ``num_neighbours`` groups are fetched on each side of a boundary.

    Null text is treated as empty. Duplicate rows and rows with a null id get slots like any other.
    If there are fewer groups than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    boundaries = lit(_find_shard_boundaries(docs, num_shards, num_neighbours)).cast(
        "array<string>"
    )
    digest_col = temp_column_name("digest")
    bucket_col = temp_column_name("lane")
    sharded_df = docs.withColumn(digest_col, md5(_text_or_empty())).withColumns(
        {
            "size": _row_size(),
            "shard": F.size(
                F.filter(boundaries, lambda boundary: boundary <= col(digest_col))
            ),
            bucket_col: pmod(xxhash64("doc_id", digest_col), lit(LANES)),
        }
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    buckets_df = sharded_df.groupBy("shard", col(bucket_col).alias("lane")).count()
    buckets_df = buckets_df.withColumn("before", cumulative_count - col("count"))
    joined_df, lookup_col = join_lookup(
        sharded_df, broadcast(buckets_df), shard=col("shard"), lane=col(bucket_col)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy("doc_id", digest_col)
    )
    return joined_df.withColumn(
        "slot", col(lookup_col)["before"] + rank_in_bucket - 1
    ).drop(digest_col, bucket_col, lookup_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous range of slots per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
