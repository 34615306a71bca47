"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Implements Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017) as a series of joins:

1. Identical sets are deduplicated and represented by their lowest document id.
2. Each set is assigned to the *family* of a leader, the most central set in its longest posting
   list. Posting lists have one entry per family, so many near duplicates collapse into one entry.
3. *Index-level skipping.* Each posting list is split into blocks by set size and position. A probe
   skips the blocks ruled out by its own size and position, and scans the others only up to the
   first entry that fails the positional filter.
4. *Answer-level skipping.* A family is stored as its leader plus each member's delta from it. A
   candidate is intersected with the leader once, and its overlap with every member is derived from
   the deltas alone.

Large families and long candidate lists are partitioned across a grid of tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.frames import run_staged_job, temp_column_name
from forecourt.llm.shingles import JaccardSimilarity, compute_rare_prefixes
from forecourt.llm.words import encode_utf8
from forecourt.operators.components import connected_components
from forecourt.operators.groups import join_group_summary
from forecourt.scratch import materialize

BLOCK_ENTRIES = 64
SIZE_CLASS_RATIO = 1.1

LEADER, MEMBER, CANDIDATE = range(3)
# ``kin`` is the connected component a set is already known to belong to, or null if there is none.
FAMILY_KEY = ("leader", "family_kin")
CELL_KEY = (*FAMILY_KEY, "slice", "part")


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds in memory at once. They do not affect the result."""

    block_bytes: int = 8 << 20
    slice_shingles: int = 1 << 18
    slice_members: int = 128
    part_candidates: int = 256


class _SetFamily:
    """A group of sets stored as deltas from a leader set."""

    def __init__(self, leader: np.ndarray, members: list[np.ndarray]):
        added = [member[~arrays.search_sorted(leader, member)[0]] for member in members]
        removed = [
            leader[~arrays.search_sorted(member, leader)[0]] for member in members
        ]
        self.leader = leader
        self.sizes = np.array([len(member) for member in members])
        deltas = np.concatenate(added + removed)
        self.shingles, self.changes = np.unique(deltas, return_inverse=True)
        self.bounds = arrays.lengths_to_offsets(
            [len(delta) for delta in added + removed]
        )

    def overlaps(self, candidate: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``candidate``: the leader's overlap adjusted by its delta."""
        is_present, positions = arrays.search_sorted(self.shingles, candidate)
        in_candidate = np.zeros(len(self.shingles), bool)
        in_candidate[positions[is_present]] = True
        n_added, n_removed = arrays.row_sums(
            in_candidate[self.changes], self.bounds
        ).reshape(2, -1)
        return _intersection_size(self.leader, candidate) + (
            n_added - n_removed
        ).astype(np.int64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.count_nonzero(arrays.search_sorted(left, right)[0]))


def _verify_leader_links(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingle_sets = (
            similarity.sets(encode_utf8(batch[name]))
            for name in ("text", "leader_text")
        )
        is_similar = [
            similarity.holds(_intersection_size(a, b), len(a), len(b))
            for a, b in zip(*shingle_sets)
        ]
        yield batch.select(["src", "dst"]).filter(is_similar)


def _iter_rows_with_shingles(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in arrays.split_batches(batches):
        shingle_sets = similarity.sets(encode_utf8(batch["text"]))
        for row, shingles in zip(batch.drop_columns("text").to_pylist(), shingle_sets):
            yield row | {"set": shingles}


def _find_cell_links(
    similarity: JaccardSimilarity, rows: Iterable[dict], spanning: bool
) -> Iterator[tuple]:
    """Stream a grid cell's candidates and yield edges to similar members. Rows must be sorted by role."""
    members, family = [], None
    for row in rows:
        if row["role"] == LEADER:
            leader = row["set"]
        elif row["role"] == MEMBER:
            members.append(row)
        elif members:
            if family is None:
                family = _SetFamily(leader, [member["set"] for member in members])
                ids = np.array([member["id"] for member in members])
                labels = (
                    np.arange(len(ids))
                    if row["family_kin"] is None
                    else np.zeros(len(ids))
                )
            size = len(row["set"])
            overlaps = family.overlaps(row["set"])
            is_smaller = (family.sizes < size) | (
                (family.sizes == size) & (ids < row["id"])
            )
            matches = np.flatnonzero(
                is_smaller & similarity.holds(overlaps, family.sizes, size)
            )
            if spanning and len(matches):
                matched_labels, first_idx = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)], matches = (
                    matched_labels[0],
                    matches[first_idx],
                )
            scores = overlaps[matches] / (
                family.sizes[matches] + size - overlaps[matches]
            )
            yield np.minimum(ids[matches], row["id"]), np.maximum(
                ids[matches], row["id"]
            ), scores


def _link_cells(
    similarity: JaccardSimilarity, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, cell_rows in groupby(
        _iter_rows_with_shingles(similarity, batches), itemgetter(*CELL_KEY)
    ):
        if edges := list(_find_cell_links(similarity, cell_rows, spanning)):
            columns = [np.concatenate(column) for column in zip(*edges)]
            yield pa.record_batch(columns, ["src", "dst", "jaccard"])


class _SimilarityJoin:
    """Intermediate tables shared by the steps of a join. ``id`` is a set's lowest ``doc_id``."""

    def __init__(
        self, docs: DataFrame, similarity: JaccardSimilarity, limits: TaskLimits
    ):
        self.similarity, self.sizes = similarity, limits
        prefixes = materialize(
            compute_rare_prefixes(docs, similarity, limits.block_bytes)
        )
        is_matchable = col("prefix").isNotNull() & col("doc_id").isNotNull()
        set_fields = struct("size", "first_position", "prefix", "text")
        self.sets = materialize(
            prefixes.filter(is_matchable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"), any_value(set_fields).alias("described"))
            .select("digest", "id", "described.*")
        )
        self.texts = self.sets.select("id", "text")
        self.membership = (
            prefixes.filter(is_matchable)
            .join(self.sets.select("digest", "id"), "digest")
            .select("doc_id", "size", "id")
            .union(prefixes.filter(~is_matchable).select("doc_id", "size", "doc_id"))
        )

    def postings(self) -> DataFrame:
        """Return one row per set and prefix ``key``.

        The key's position is encoded as ``reach``: the size of the largest set that could still be
        similar if this were the first shingle the two sets share.
        """
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        remaining_sql = "size - first_position - pos"
        reach = expr(
            f"({remaining_sql}) * {numerator + denominator} DIV {numerator} - size"
        ).alias("reach")
        exploded = self.sets.select("*", posexplode("prefix").alias("pos", "key"))
        return exploded.select("key", "id", "size", reach)

    def leaders(self) -> DataFrame:
        """Assign a ``leader`` to each set that shares at least one posting list with another set."""
        centrality_order = struct((-col("reach") / col("size")).alias("lateness"), "id")
        posting_lists = (
            self.postings()
            .groupBy("key")
            .agg(F.min(centrality_order).alias("head"), F.count("*").alias("length"))
            .filter("length > 1")
        )
        longest_list = F.min(struct(-col("length"), "head"))
        return materialize(
            join_group_summary(self.postings(), posting_lists, ["key"])
            .groupBy("id")
            .agg(longest_list["head"]["id"].alias("leader"))
        )

    def leader_links(self, leaders: DataFrame) -> DataFrame:
        return (
            leaders.filter("id != leader")
            .join(self.texts, "id")
            .join(self.texts.toDF("leader", "leader_text"), "leader")
            .withColumnsRenamed({"id": "src", "leader": "dst"})
            .mapInArrow(
                partial(_verify_leader_links, self.similarity), "src long, dst long"
            )
        )

    def candidates(self, families: DataFrame) -> DataFrame:
        """Pair each set with the families that may contain a similar set of equal or smaller size."""
        postings = self.postings().join(families, "id")
        size_class = floor(log(SIZE_CLASS_RATIO, "least_size")).alias("size_class")
        reach_window = Window.partitionBy("key", "size_class").orderBy(
            desc("most_reach")
        )
        entry = struct("most_reach", "least_size", "only_id", *FAMILY_KEY)
        blocks = (
            postings.filter("reach >= size")
            .groupBy("key", "leader", col("kin").alias("family_kin"))
            .agg(
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
                when(F.min("id") == F.max("id"), F.min("id")).alias("only_id"),
            )
            .select("*", size_class)
            .withColumn("block", ceil(row_number().over(reach_window) / BLOCK_ENTRIES))
            .groupBy("key", "size_class", "block")
            .agg(
                F.min("least_size").alias("least_size"),
                F.max("most_reach").alias("most_reach"),
                sort_array(collect_list(entry), asc=False).alias("entries"),
            )
        )
        size_filter = col("least_size") <= least("size", "reach")
        return (
            postings.drop("leader")
            .join(blocks, "key")
            .filter(size_filter & (col("most_reach") >= col("size")))
            .select("id", "kin", "size", "reach", inline(_reachable_entries()))
            .filter(size_filter & ~col("only_id").eqNullSafe(col("id")))
            .filter(coalesce(col("kin") != col("family_kin"), lit(True)))
            .select("id", *FAMILY_KEY)
            .distinct()
        )

    def links(self, families: DataFrame, spanning: bool) -> DataFrame:
        """Return edges between similar sets that are not already in the same ``kin`` component.

        If ``spanning`` is true, emit only enough edges to preserve connectivity.
        """
        candidates = materialize(self.candidates(families))
        members = families.withColumnRenamed("kin", "family_kin")
        load_factors = (
            F.sum("size") / self.sizes.slice_shingles,
            F.count("*") / self.sizes.slice_members,
        )
        n_slices = ceil(greatest(*load_factors)).alias("slices")
        n_parts = ceil(F.count("*") / self.sizes.part_candidates).alias("parts")
        grid_sizes = materialize(
            join_group_summary(
                members.join(self.sets.select("id", "size"), "id")
                .groupBy(*FAMILY_KEY)
                .agg(n_slices),
                candidates.groupBy(*FAMILY_KEY).agg(n_parts),
                FAMILY_KEY,
            )
        )
        tagged_sets = (
            grid_sizes.select(
                col("leader").alias("id"), *FAMILY_KEY, lit(LEADER).alias("role")
            )
            .unionByName(members.withColumn("role", lit(MEMBER)))
            .unionByName(candidates.withColumn("role", lit(CANDIDATE)))
        )
        find_edges = partial(_link_cells, self.similarity, spanning)
        return (
            join_group_summary(tagged_sets, grid_sizes, FAMILY_KEY)
            .join(self.texts, "id")
            .withColumn("slice", _assign_grid_indices("slices", MEMBER))
            .withColumn("part", _assign_grid_indices("parts", CANDIDATE))
            .select(*CELL_KEY, "role", "id", "text")
            .repartition(*CELL_KEY)
            .sortWithinPartitions(*CELL_KEY, "role", "id")
            .mapInArrow(find_edges, "src long, dst long, jaccard double")
        )


def _reachable_entries() -> Column:
    """Return a block's leading entries with ``most_reach >= size``, found by binary search."""

    def advance(count: Column, step: Column) -> Column:
        is_reachable = get("entries", count + step - 1)["most_reach"] >= col("size")
        return when(is_reachable, count + step).otherwise(count)

    steps = [1 << power for power in reversed(range(BLOCK_ENTRIES.bit_length()))]
    return F.slice("entries", 1, aggregate(lit(steps), lit(0), advance))


def _assign_grid_indices(count_col: str, role: int) -> Column:
    """Hash rows with the given role to one grid index, and replicate other rows to every index."""
    hashed_index = array(pmod(xxhash64("id", "role"), col(count_col)))
    all_indices = sequence(lit(0), col(count_col) - 1)
    return explode(when(col("role") == role, hashed_index).otherwise(all_indices))


def _build_similarity(width: int, threshold: float) -> JaccardSimilarity:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles have at least one word, and the threshold is in (0, 1]"
        )
    return JaccardSimilarity(width, Fraction(threshold).limit_denominator(10**6))


def _compute_components(
    docs: DataFrame, similarity: JaccardSimilarity, limits: TaskLimits
) -> DataFrame:
    join = _SimilarityJoin(docs, similarity, limits)
    leaders = join.leaders()
    leader_components = connected_components(join.leader_links(leaders)).toDF(
        "id", "kin"
    )
    edges = join.links(
        materialize(leaders.join(leader_components, "id", "left")), spanning=True
    )
    components = connected_components(
        edges.select("src", "dst").union(leader_components)
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("first"))
    labels = join_group_summary(components, min_ids, ["component"]).select(
        col("node").alias("id"), "first"
    )
    return join.membership.join(labels, "id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "id").alias("component_id"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Text is split on ASCII whitespace and only A-Z is lowercased. Each document is represented by
    its distinct ``width``-word shingles as 64-bit hashes; a shorter text is a single shingle. Two
    documents match if their Jaccard similarity is at least ``threshold``, compared using integer
    arithmetic, and clusters are the connected components of those matches. Pairs already connected
    through their leaders are skipped, so the cost of a group of near duplicates is linear in its
    size.

    Null texts and texts with no words have an empty set and never match. Rows with a null id never
    match and get a null component. Duplicate rows each get an output row, and different texts with
    the same id are treated as one document with the union of their matches.
    """
    similarity = _build_similarity(width, threshold)
    return run_staged_job(
        docs.sparkSession, lambda: _compute_components(docs, similarity, limits)
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    limits: TaskLimits = TaskLimits(),
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join and return the matching pairs and the set membership.

    The first DataFrame has ``src``, ``dst`` and ``jaccard`` for every pair of distinct similar sets.
    The second maps each ``doc_id`` to the ``set_id`` used in those pairs. See
    ``cluster_near_duplicates`` for the matching rules and edge cases.
    """
    join = _SimilarityJoin(docs, _build_similarity(width, threshold), limits)
    families = join.leaders().withColumn("kin", lit(None).cast("long"))
    membership = join.membership.select("doc_id", col("id").alias("set_id"))
    return join.links(families, spanning=False), membership


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    id_col = temp_column_name("member")
    row_num_col = temp_column_name("place")
    # Find the near-duplicate and repeated ids first, so all other rows can skip the ranking window.
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, width, threshold)
        .dropna()
        .groupBy(col("doc_id").alias(id_col))
        .agg(
            expr("every(doc_id = component_id) AS is_first"), F.count("*").alias("rows")
        )
        .filter("NOT is_first OR rows > 1")
    )
    repeated_ids = materialize(duplicate_ids.filter("is_first").select(id_col))
    # Salt null ids with a hash of the text to avoid skew in the join.
    join_condition = (coalesce("doc_id", xxhash64("text")) == col(id_col)) & isnotnull(
        "doc_id"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        "text", _non_text_columns_as_json(docs)
    )
    # Spark also applies this limit before the shuffle, so each task shuffles only one row per id.
    first_rows = (
        docs.join(repeated_ids, join_condition, "left_semi")
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
    return docs.join(duplicate_ids.select(id_col), join_condition, "left_anti").union(
        first_rows
    )


def _non_text_columns_as_json(docs: DataFrame) -> Column:
    return to_json(struct(docs.drop("text")["*"]))
