"""Best-fit packing of documents into training sequences, in bulk-synchronous passes.

Sequential best-fit decreasing assigns each piece, longest first, to the smallest gap (free space in a sequence) that
fits it. With pieces and gaps sorted together by descending size, this is equivalent to bracket matching: a gap opens a
bracket and a piece closes the most recent open one. Bracket matching can be parallelised. A running total over sorted
ranges gives each row its nesting depth, and within a depth a piece's matching gap is the preceding row. Pieces
competing for gaps of the same size have different ranks, hence different depths, so their assignments never conflict.

Each pass opens new sequences according to a lower bound on what the pending pieces need, matches pieces to gaps and
updates the gap sizes. Only the size histogram, which is bounded by the sequence length, is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.llm.running_totals import with_exclusive_running_total
from aerosift.llm.tokens import tokenize_pieces
from aerosift.storage.scratch import Workspace, materialize

# Open sequences for one length class at a time (pieces that fit once, twice, ...) up to this class, so that shorter
# pieces fill the gaps left by longer ones. Beyond this class, pieces are short enough to pack well in any order.
_SEPARATE_CLASSES = 5
_NEW_GAPS_PER_TASK = 1_000_000


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Split documents with :func:`tokenize_pieces` and assign each piece a ``sequence_id`` and ``offset``.

    Each sequence holds at most ``max_tokens`` tokens, contiguous from offset 0. Rows with duplicate ids, such as those
    produced by source mixing, are each packed once. Ties in length are broken by a hash of the id and content. Null or
    empty text yields one piece containing only ``end_id``, and long text is split into as many pieces as needed. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenized = tokenize_pieces(docs, tokenizer_file, max_tokens, end_id)
    numbered = tokenized.withColumns(
        {"number": F.monotonically_increasing_id(), "draw": F.xxhash64("doc_id", "ids")}
    )
    pieces = materialize(numbered)
    full = pieces.filter(F.col("length") == max_tokens)
    short = pieces.filter(F.col("length") < max_tokens)
    with Workspace(docs.sparkSession) as workspace:
        assignments = materialize(pack_best_fit(short, max_tokens, workspace))

    # Full-length pieces each fill a sequence and need no shuffle. Odd sequence ids are reserved for them.
    standalone = full.selectExpr(
        *tokenized.columns, "2 * number + 1 AS sequence_id", "0L AS offset"
    )
    packed = short.join(assignments, "number").selectExpr(
        *tokenized.columns, "2 * sequence AS sequence_id", "offset"
    )
    return standalone.unionByName(packed)


def pack_best_fit(pieces: DataFrame, capacity: int, workspace: Workspace) -> DataFrame:
    """Assign each piece a ``sequence`` and ``offset``.

    ``pieces`` must have a unique ``number``, a ``length`` and a random tie-breaker column ``draw``.
    """
    spark = pieces.sparkSession
    state = pieces.selectExpr(
        "false AS is_gap", "number", "draw", "int(length) AS size"
    )
    assignments = pieces.selectExpr("number", "0L AS sequence", "0L AS offset").limit(0)
    n_opened = 0
    while True:
        piece_counts, gap_counts = _count_sizes(state, capacity)
        if not piece_counts.any():
            return assignments
        n_new = _min_new_sequences(piece_counts, gap_counts)
        new_ids = spark.range(
            n_opened, n_opened + n_new, 1, n_new // _NEW_GAPS_PER_TASK + 1
        )
        new_gaps = new_ids.selectExpr(
            "true AS is_gap",
            "id AS number",
            "xxhash64(id) AS draw",
            f"{capacity} AS size",
        )
        n_opened += n_new
        gap_counts[capacity] += n_new

        updated = workspace.store(
            _update_gaps(
                _match_pieces_to_gaps(
                    state.unionByName(new_gaps), piece_counts, gap_counts
                ),
                capacity,
            )
        )
        assignments = assignments.unionByName(
            updated.filter("NOT is_gap AND sequence IS NOT NULL").select(
                assignments.columns
            )
        )
        state = updated.filter("if(is_gap, size > 0, sequence IS NULL)").select(
            state.columns
        )


def _count_sizes(state: DataFrame, capacity: int) -> np.ndarray:
    """Return the size histograms of pending pieces (row 0) and gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, n_rows in state.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = n_rows
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the longest length class, from token and piece counts."""
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    lengths = np.flatnonzero(piece_counts)
    length_class = capacity // lengths[-1]
    lower_bound = 0
    for length in (
        lengths[capacity // lengths == length_class]
        if length_class <= _SEPARATE_CLASSES
        else lengths
    ):
        extra_tokens = (piece_counts[length:] - gap_counts[length:]) @ sizes[length:]
        extra_pieces = piece_counts[length:].sum() - gap_counts @ (sizes // length)
        lower_bound = max(
            lower_bound,
            -(-extra_tokens // capacity),
            -(-extra_pieces // (capacity // length)),
        )
    return int(lower_bound)


def _lookup_by_size(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<bigint>")[F.col("size")]


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Add a ``sequence`` column with each gap's own sequence and each piece's assigned one (null if unmatched).

    Each gap is split into slots sized for the longest piece that fits, so short pieces need few passes. Gaps too
    small for any pending piece are dropped.
    """
    sizes = np.arange(len(gap_counts))
    longest_fit = np.maximum.accumulate(sizes * (piece_counts > 0))
    max_slots_needed = -(-np.cumsum(piece_counts) // np.maximum(gap_counts, 1))
    slots_per_gap = np.minimum(sizes // np.maximum(longest_fit, 1), max_slots_needed)
    slot_counts = gap_counts * slots_per_gap
    depth_after = np.cumsum((slot_counts - piece_counts)[::-1])[::-1]
    peak_depth = _lookup_by_size(depth_after + piece_counts)

    n_slots = F.when(F.col("is_gap"), _lookup_by_size(slots_per_gap)).otherwise(1)
    candidates = state.withColumn("seats", n_slots).filter("seats > 0")
    max_group_size = int(max(piece_counts.max(), gap_counts.max()))
    ranked = with_exclusive_running_total(
        candidates,
        "rank",
        F.col("seats"),
        ["size", "is_gap"],
        ["draw", "number"],
        max_group_size,
    )
    exploded = ranked.selectExpr("*", "explode(sequence(0, seats - 1)) AS seat")
    brackets = exploded.withColumn("depth", peak_depth - F.col("rank") - F.col("seat"))

    gap_sequence = F.when(F.col("is_gap"), F.col("number"))
    prev_sequence = F.lag(gap_sequence).over(
        Window.partitionBy("depth").orderBy(F.desc("size"), F.desc("is_gap"))
    )
    matched = brackets.withColumn("sequence", F.coalesce(gap_sequence, prev_sequence))
    return matched.filter("seat = 0").select(*state.columns, "sequence")


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute each matched piece's ``offset`` and subtract the assigned pieces from each gap's size."""
    sequence_window = Window.partitionBy(
        F.col("sequence").isNull(), F.coalesce("sequence", "number")
    )
    ordered_window = sequence_window.orderBy(
        F.desc("is_gap"), F.desc("size"), "draw", "number"
    )
    delta = F.when(F.col("is_gap"), F.col("size")).otherwise(-F.col("size"))
    running_space = F.sum(delta).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    final_space = F.sum(delta).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    size = F.when(F.col("is_gap"), final_space.cast("int")).otherwise(F.col("size"))
    return matched.withColumns(
        {"offset": capacity - running_space - F.col("size"), "size": size}
    )
