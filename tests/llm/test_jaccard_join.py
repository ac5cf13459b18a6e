from itertools import combinations
from random import Random

import pytest

from aerosift.llm import jaccard_join
from aerosift.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.support import ascii_lower, make_corpus, random_words, split_words
from tests.support import collect_rows


def brute_force_components(texts, ngram_size, threshold_pct):
    ngrams = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        ngrams.append(
            {
                tuple(words[i : i + ngram_size])
                for i in range(max(len(words) - ngram_size + 1, 1))
                if words
            }
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if ngrams[a] and 100 * len(ngrams[a] & ngrams[b]) >= threshold_pct * len(
            ngrams[a] | ngrams[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (doc_id, len(ngrams[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_components_match_brute_force(spark, many_partitions, width, percent):
    rng = Random(width)
    texts = [None, "", " \n", "One", "one", "É", "é", "a b", "A\tB\n", "a b", "b a"]
    for _ in range(12):
        base_words = random_words(rng, rng.randint(6, 120))
        texts += [
            " ".join(apply_random_edits(rng, base_words, rng.randint(0, 4)))
            for _ in range(12)
        ]
    edited_words = random_words(rng, 100)
    for _ in range(60):
        texts.append(" ".join(edited_words := apply_random_edits(rng, edited_words, 1)))
    rng.shuffle(texts)
    components_df = find_near_duplicate_components(
        make_corpus(spark, texts), width, percent / 100
    )
    assert collect_rows(components_df) == brute_force_components(texts, width, percent)


def test_multi_pass_join_on_small_vocabulary_matches_brute_force(spark):
    rng = Random(0)
    texts = [
        " ".join(rng.sample([f"w{n}" for n in range(24)], rng.randint(7, 10)))
        for _ in range(700)
    ]
    assert collect_rows(
        find_near_duplicate_components(make_corpus(spark, texts), 1, 0.75)
    ) == brute_force_components(texts, 1, 75)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    docs_df = make_corpus(
        spark,
        [
            make_text("a", 20),
            make_text("a", 17),
            make_text("b", 19),
            make_text("b", 16),
        ],
    )
    assert collect_rows(find_near_duplicate_components(docs_df, 1, 0.85)) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 19, 2),
        (3, 16, 3),
    ]


def test_finds_large_component_without_verifying_all_pairs(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs_df, *args):
        verified_pairs.extend(collect_rows(pairs_df))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rng = Random(1)
    base_words = random_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, base_words, 2)) for _ in range(1500)]
    assert set(
        collect_rows(
            find_near_duplicate_components(make_corpus(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * len(texts)


def test_long_texts_are_compared_without_truncation(spark):
    rng = Random(2)
    prefix = random_words(rng, 60_000)
    suffix = random_words(rng, 60_000)
    word_lists = [
        prefix + suffix,
        prefix + random_words(rng, 60_000),
        apply_random_edits(rng, prefix + suffix, 50),
    ]
    components_df = find_near_duplicate_components(
        make_corpus(spark, [" ".join(words) for words in word_lists])
    )
    assert collect_rows(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_handles_null_and_duplicate_ids(spark):
    docs_df = make_corpus(
        spark, [(None, "x y"), (1, "x y"), (1, "x y"), (2, "a"), (2, "x y"), (3, "a")]
    )
    assert collect_rows(find_near_duplicate_components(docs_df)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, collect_rows(deduped_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (1,), (1,), (3,)],
    )
