from collections import Counter
from random import Random

import pytest

from aerosift.llm import running_totals
from aerosift.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    resample_documents,
)
from aerosift.llm.queries import build_standard_mix
from tests.llm.support import make_corpus
from tests.support import make_df, collect_rows


def make_document(doc_id, num_words, source):
    return doc_id, " ".join(["w"] * num_words), source


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(spark):
    # Weights in code point order: Z=1, a=2, b=3, é=1, null=2. Source b is capped first; its excess pushes a to the cap.
    rows = [
        make_document(0, 820, "Z"),
        make_document(1, 80, "a"),
        make_document(2, 10, "b"),
        (3, None, "é"),
        make_document(4, 90, None),
        (5, "", "a"),
    ]
    assert collect_rows(
        build_standard_mix(make_corpus(spark, rows)).documents,
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ) == [
        (0, 820, 820, 460.0, 460),
        (1, 80, 80, 240.0, 240),
        (2, 10, 10, 30.0, 30),
        (3, 0, 0, 0.0, 0),
        (4, 90, 90, 270.0, 270),
        (5, 0, 80, 240.0, 0),
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    return [
        make_document(doc_id, rng.randint(1, 60), rng.choice("aaaaaabcd"))
        for doc_id in range(900)
    ]


def run_source_mixing(spark, rows, partitions=3):
    sizes_df = compute_document_sizes(make_corpus(spark, rows, partitions))
    return mix_sources(sizes_df, assign_cyclic_weights(sizes_df), block_words=16)


def test_blocks_are_fixed_size_and_every_prefix_matches_target_proportions(spark, rows):
    mix = run_source_mixing(spark, rows)
    targets = dict(collect_rows(mix.documents, "source", "target"))
    words_by_source = Counter()
    words_by_slot = Counter()
    for slot, offset, source, num_words in collect_rows(
        mix.pieces, "slot", "offset", "source", "words"
    ):
        assert words_by_slot[slot] == offset
        words_by_slot[slot] += num_words
        words_by_source[source] += num_words
        assert (
            abs(
                words_by_source[source]
                - words_by_source.total() * targets[source] / sum(targets.values())
            )
            < 5 * 16
        )
    assert words_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(num_words != 16 for num_words in words_by_slot.values()) <= len(targets)
    for size, source_size, target, num_words in collect_rows(
        mix.documents, "size", "source_size", "target", "taken"
    ):
        assert (
            target // source_size * size
            <= num_words
            <= min(target // source_size + 1, 3) * size
        )


def test_mix_is_independent_of_partitioning_and_range_splits(
    spark, rows, monkeypatch, request
):
    expected = collect_rows(run_source_mixing(spark, rows).pieces)
    request.getfixturevalue("many_partitions")
    monkeypatch.setattr(running_totals, "SMALL_GROUP", 2)
    assert (
        collect_rows(run_source_mixing(spark, rows[::-1], partitions=7).pieces)
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    docs_df = make_corpus(
        spark,
        [
            make_document(1, 5, "a"),
            make_document(1, 5, "a"),
            make_document(None, 5, "a"),
            make_document(2, 15, "b"),
            (3, None, "a"),
        ],
    )
    mix = mix_sources(
        compute_document_sizes(docs_df),
        make_df(spark, "source string, weight double", [("a", 1.0)]),
    )
    assert collect_rows(mix.documents, "doc_id", "taken") == [
        (None, 10),
        (1, 10),
        (1, 10),
        (2, 0),
        (3, 0),
    ]
    resampled_df = resample_documents(docs_df, mix)
    assert (resampled_df.columns, collect_rows(resampled_df, "doc_id")) == (
        docs_df.columns,
        [(None,)] * 2 + [(1,)] * 4,
    )
