"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled every epoch and split into blocks with a fixed word count. Each source is
assigned an interval proportional to its target, and slot ``i`` of the mix goes to the source whose interval contains
the ``i``-th point of the van der Corput sequence. A source's ``r``-th slot holds its ``r``-th block. Because the points
are evenly distributed, any contiguous range of the mix approximates the target proportions, and the full mix matches
them to the nearest word.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.text import quoted
from aerosift.llm.corpus import row_key
from aerosift.llm.running_totals import with_exclusive_running_total
from aerosift.operators.joins import with_join_hint
from aerosift.operators.ordering import with_global_row_number
from aerosift.storage.scratch import Workspace, materialize

_WORD = r"[^\x20\x09-\x0D]+"
_POINTS_PER_CELL = 1024
_SLOTS_PER_TASK = 1 << 22


class Mix(NamedTuple):
    """``documents`` has a row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``pieces`` defines the mix when ordered by ``slot`` and ``offset``. Each row is a span of ``words`` words of
    ``doc_id`` starting at ``first_word``, and ``epoch`` is the document's repetition index. Slot numbers increase but
    may have gaps.
    """

    documents: DataFrame
    pieces: DataFrame


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``source`` and word count (``size``) so that planning a mix does not rescan the text.

    Null or empty text has size 0. Texts are counted in full regardless of length, and other columns are ignored.
    """
    return materialize(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            row_key(docs).alias("row"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
            .cast("bigint")
            .alias("size"),
        )
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = with_global_row_number(
        sizes.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        weights[((F.col("position") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the total words from :func:`compute_document_sizes`, proportional to ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each
    source contributes its target rounded to whole words, so its last document may be truncated. Null is treated as a
    regular source, and sources without a positive weight contribute nothing. Every row counts, even if its id is null
    or duplicated. Rows of size 0 contribute nothing, and empty input produces an empty mix. The result is
    deterministic for the same rows and ``seed``, regardless of which of several identical rows is sampled.
    """
    # Wrap the source in a struct to get a null-safe join and grouping key.
    sizes, weights = (
        df.withColumn("origin", F.struct("source")).drop("source")
        for df in (sizes, weights)
    )
    with Workspace(sizes.sparkSession) as work:
        totals = sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
        weighted = totals.join(
            weights.groupBy("origin").agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
        targets = _with_targets(work.store(weighted), share, max_epochs)
        sources = materialize(
            targets.withColumn("quota", F.round("target").cast("bigint"))
        )
        lookup = with_join_hint(sources)

        max_docs = sources.agg(F.max("n_docs")).first()[0] or 0
        blocks = _build_shuffled_blocks(
            sizes.join(lookup, "origin"), block_words, seed, max_docs
        )
        segments = materialize(
            blocks.join(
                _assign_block_slots(sources, block_words, work), ["origin", "block"]
            )
        )

    sampled_words = segments.groupBy("number").agg(F.sum("words").alias("taken"))
    documents = (
        sizes.join(lookup, "origin")
        .join(sampled_words, "number", "left")
        .fillna(0, "taken")
    )
    return Mix(
        documents.select(
            "row.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "taken",
            "row",
        ),
        segments.select(
            "slot", "offset", "origin.source", "doc_id", "epoch", "first_word", "words"
        ),
    )


def resample_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Replicate each row of ``docs`` as often as ``mix`` samples it, rounding half up to whole documents."""
    n_copies = F.sum(F.expr("(2 * taken + size) div (2 * size)")).alias("copies")
    docs_by_key = mix.documents.filter("size > 0").groupBy(
        F.struct("row", "source").alias("key")
    )
    counts = materialize(
        docs_by_key.agg(n_copies, F.count("*").alias("n_rows")).filter("copies > 0")
    )

    def replicate_rows(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
        lookup = materialize(
            copy_counts.select("key", F.explode(F.sequence(F.lit(1), "copies"))).select(
                "key"
            )
        )
        join_key = F.struct(
            row_key(rows).alias("row"), rows["source"].cast("string").alias("source")
        )
        return rows.join(lookup, join_key == lookup["key"]).select(
            *(rows[quoted(name)] for name in rows.columns)
        )

    resampled = replicate_rows(docs, counts.filter("n_rows = 1"))
    duplicate_counts = counts.filter("n_rows > 1")
    if duplicate_counts.isEmpty():
        return resampled
    return resampled.union(
        replicate_rows(
            docs.dropDuplicates(["doc_id", "text", "source"]), duplicate_counts
        )
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling, redistributing the excess of capped sources."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, max_words))
        scale = next_scale


def _build_shuffled_blocks(
    docs: DataFrame, block_words: int, seed: int, max_docs: int
) -> DataFrame:
    """Shuffle each source's documents and return the segments in each ``block``, up to the source's quota."""
    epochs = F.explode(F.expr("sequence(0, int((quota - 1) div source_size))")).alias(
        "epoch"
    )
    replicated = docs.filter("size > 0 AND quota > 0").select("*", epochs)
    shuffled = replicated.withColumn("draw", F.xxhash64("row", "epoch", F.lit(seed)))
    offsets = with_exclusive_running_total(
        shuffled,
        "before",
        F.col("size"),
        ["origin", "epoch"],
        ["draw", "number"],
        max_docs,
    )
    spans = (
        offsets.withColumn("start", F.expr("epoch * source_size + before"))
        .withColumn("end", F.expr("least(start + size, quota)"))
        .filter("start < end")
    )
    segments = spans.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (end - 1) div {block_words})) AS block",
    )
    return segments.withColumn(
        "piece_start", F.expr(f"greatest(start, block * {block_words})")
    ).selectExpr(
        "origin",
        "block",
        "number",
        "row.doc_id",
        "epoch",
        f"piece_start % {block_words} AS offset",
        "piece_start - start AS first_word",
        f"least(end, (block + 1) * {block_words}) - piece_start AS words",
    )


def _assign_block_slots(
    sources: DataFrame, block_words: int, work: Workspace
) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    Source intervals are measured in blocks. The bit-reversal permutation of the slot numbers visits each point once,
    so every source gets exactly one slot per block. Points beyond the last interval are skipped.
    """
    block_counts = sources.filter("quota > 0").selectExpr(
        "origin",
        "xxhash64(origin) AS draw",
        f"(quota - 1) div {block_words} + 1 AS blocks",
    )
    n_sources, n_blocks, max_blocks = (
        block_counts.agg(F.count("*"), F.sum("blocks"), F.max("blocks"))
        .fillna(0)
        .first()
    )
    intervals = with_exclusive_running_total(
        block_counts, "first_point", F.col("blocks"), [], ["draw", "origin"], n_sources
    )
    cells = f"explode(sequence(first_point div {_POINTS_PER_CELL}, (first_point + blocks - 1) div {_POINTS_PER_CELL}))"
    binned_intervals = with_join_hint(
        work.store(
            intervals.selectExpr("origin", "first_point", "blocks", f"{cells} AS cell")
        )
    )

    bits = max(1, (n_blocks - 1).bit_length())
    bit_reversal_expr = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    slots = sources.sparkSession.range(
        0, 1 << bits, 1, (1 << bits) // _SLOTS_PER_TASK + 1
    )
    points = slots.selectExpr(
        "id AS slot",
        f"shiftleft(id, {63 - bits}) AS progress",
        f"{bit_reversal_expr} AS point",
    )
    source_slots = (
        points.withColumn("cell", F.expr(f"point div {_POINTS_PER_CELL}"))
        .join(binned_intervals, "cell")
        .filter("point >= first_point AND point < first_point + blocks")
        .select("origin", "slot", "progress")
    )
    return with_exclusive_running_total(
        source_slots, "block", F.lit(1), ["origin"], ["progress"], max_blocks
    ).drop("progress")
