"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, with prefix filtering.

When all sets use the same global ordering, two similar sets must share a shingle within short prefixes. Sorting the
rarest shingles first means few other pairs do (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Pairs that share a prefix shingle go through length, positional and suffix filters and are then verified once.

A large cluster of near duplicates would still generate a quadratic number of pairs. Pairs that are already connected
cannot change the result, so the join runs in passes. In each pass, some of a shingle's documents probe the rest of its
posting list and are then removed from it. A shingle is resolved once all its documents are in one component. The first
pass probes with the most representative document, which connects most of a cluster. Later passes use increasingly
large samples of the documents outside the largest component.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.shingles import build_frequency_ordered_sets
from aerosift.operators.graph import connected_components
from aerosift.storage.scratch import Workspace, materialize

# The suffix filter splits the hash space into fixed buckets; overlap per bucket is at most the smaller suffix count.
_SUFFIX_PARTS = [f"suffix_{bucket}" for bucket in range(8)]
_PROBE_GROWTH = 32
_SETS_PER_BATCH = 512


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``similarity``. A set holds
    the 64-bit hashes of the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter text forms
    a single shingle; a text that is null or has no words matches nothing. Rows with a null id are excluded, and rows
    sharing an id are treated as one document with the lexicographically greatest text. Texts are processed in full
    regardless of length, other columns are ignored, and empty input produces an empty result.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )

    with Workspace(docs.sparkSession) as work:
        sets = work.store(build_frequency_ordered_sets(docs, shingle_words, threshold))
        distinct_sets = work.store(
            sets.filter("size(shared) > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("node"), F.first("shared").alias("shared"))
        )
        components = _cluster_similar_sets(
            distinct_sets.drop("fingerprint"), threshold, work
        )
        nodes = sets.join(
            distinct_sets.select("fingerprint", "node"), "fingerprint", "left"
        )
        labelled = nodes.withColumn("node", F.coalesce("node", "doc_id")).join(
            components, "node", "left"
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, node) AS component_id",
        ]
        return materialize(labelled.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Drop near duplicates, keeping all rows with the smallest id in each component and all rows with a null id."""
    components = find_near_duplicate_components(docs, shingle_words, similarity)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Return the ``node`` and ``component`` of each set that is connected to a node with a smaller id."""
    components = sets.selectExpr("node", "node AS component").limit(0)
    verified = sets.selectExpr("node AS low", "node AS high").limit(0)
    schema = ", ".join(
        f"{name} bigint" for name in ["shingle", "node", "size", "rest", *_SUFFIX_PARTS]
    )
    postings = work.store(
        sets.mapInArrow(
            lambda batches: _build_prefix_postings(batches, threshold), schema
        )
    )

    for pass_number in count():
        labelled = postings.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        active_postings = work.store(
            _choose_probes(labelled, threshold, pass_number, work)
        )
        pairs = _generate_candidate_pairs(active_postings, threshold).join(
            verified, ["low", "high"], "left_anti"
        )
        pair_results = work.store(_verify(pairs, sets, threshold))
        verified = verified.union(pair_results.select("low", "high"))
        if not (edges := pair_results.filter("linked")).isEmpty():
            merges = connected_components(
                edges.select("one_component", "other_component")
            )
            components = (
                work.store(_apply_component_merges(components, merges))
                if pass_number
                else merges
            )
        postings = active_postings.filter("NOT probes AND NOT last_pass").select(
            postings.columns
        )
        if postings.isEmpty():
            return components


def _apply_component_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    joined = components.join(
        merges.toDF("component", "merged_into"), "component", "left"
    )
    return joined.selectExpr(
        "node", "coalesce(merged_into, component) AS component"
    ).union(merges)


def _build_prefix_postings(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a posting per prefix shingle, with its inclusive suffix length in total (``rest``) and per hash bucket."""
    for sets in (
        batch.slice(i, _SETS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _SETS_PER_BATCH)
    ):
        shingles = sets["shared"].flatten().to_numpy()
        sizes = sets["size"].to_numpy()
        lengths = pc.list_value_length(sets["shared"]).to_numpy()
        set_idx = np.repeat(np.arange(len(sets)), lengths)
        suffix_lengths = np.cumsum(lengths)[set_idx] - np.arange(len(shingles))
        prefix_idx = np.flatnonzero(
            suffix_lengths * threshold.denominator
            >= sizes[set_idx] * threshold.numerator
        )
        columns = {
            "shingle": shingles[prefix_idx],
            "node": sets["node"].take(set_idx[prefix_idx]),
            "size": sizes[set_idx[prefix_idx]],
            "rest": suffix_lengths[prefix_idx],
        }
        bucket_ids = shingles % len(_SUFFIX_PARTS)
        for bucket, name in enumerate(_SUFFIX_PARTS):
            cumulative_counts = np.concatenate([[0], np.cumsum(bucket_ids == bucket)])
            columns[name] = (
                cumulative_counts[prefix_idx + suffix_lengths[prefix_idx]]
                - cumulative_counts[prefix_idx]
            )
        yield pa.record_batch(columns)


def _meets_threshold_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Build an integer-only SQL predicate that tests whether the overlap and set sizes meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator}L >= ({size} + {other_size}) * {numerator}L"


def _choose_probes(
    postings: DataFrame, threshold: Fraction, pass_number: int, work: Workspace
) -> DataFrame:
    """Return the postings that can still merge components, with ``probes`` and ``last_pass`` flags.

    Every cross-component pair has a node outside the shingle's largest component, so only those nodes need to probe.
    """
    n_rarer_shingles = F.col("size") - F.col("rest")
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.min(F.struct(n_rarer_shingles, "size", "node")).alias("typical"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component", "members").alias("main_component"),
        (F.sum("members") - F.max("members")).alias("strays"),
        F.sum("members").alias("members"),
        F.min("smallest").alias("smallest"),
        F.min("typical")["node"].alias("typical"),
    )
    unresolved = postings.join(
        work.store(shingle_stats.filter("strays > 0")), "shingle"
    )
    eligible = unresolved.filter(
        _meets_threshold_sql("rest", "size", "smallest", threshold)
    )

    if pass_number == 0:
        return eligible.selectExpr(
            *postings.columns, "node = typical AS probes", "members = 2 AS last_pass"
        )
    probe_budget = _PROBE_GROWTH**pass_number
    is_probe = f"component != main_component AND pmod(xxhash64(node, {pass_number}), strays) < {probe_budget}"
    return eligible.selectExpr(
        *postings.columns,
        f"{is_probe} AS probes",
        f"strays <= {probe_budget} AS last_pass",
    )


def _generate_candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct pairs that pass all filters on any shingle. Similar pairs pass on their first shared one."""
    length_filter = _meets_threshold_sql(
        "least(a.size, b.size)", "a.size", "b.size", threshold
    )
    positional_filter = _meets_threshold_sql(
        "least(a.rest, b.rest)", "a.size", "b.size", threshold
    )
    suffix_overlap = " + ".join(
        f"least(a.{column}, b.{column})" for column in _SUFFIX_PARTS
    )
    suffix_filter = _meets_threshold_sql(suffix_overlap, "a.size", "b.size", threshold)
    joined = postings.filter("probes").alias("a").join(postings.alias("b"), "shingle")
    pairs = joined.filter(
        f"a.component != b.component AND {length_filter} AND {positional_filter} AND {suffix_filter}"
    )
    return pairs.selectExpr(
        "least(a.node, b.node) AS low",
        "greatest(a.node, b.node) AS high",
        "least(a.component, b.component) AS one_component",
        "greatest(a.component, b.component) AS other_component",
    ).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    columns = pairs.columns
    for side in ("low", "high"):
        pairs = pairs.join(
            sets.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            ),
            side,
        )
    is_match = _meets_threshold_sql(
        "size(array_intersect(low_shared, high_shared))",
        "low_size",
        "high_size",
        threshold,
    )
    return pairs.selectExpr(*columns, f"{is_match} AS linked")
