from collections import defaultdict
from random import Random

import pytest

from aerosift.llm.bloom import build_duplicate_filter
from aerosift.llm.line_dedup import deduplicate_lines
from tests.llm.support import ascii_lower, make_corpus, random_words
from tests.support import assert_same_rows, collect_rows


def brute_force_line_dedup(rows, min_chars, min_docs, select_id):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            ids_by_key[normalize(line)].add(doc_id)
    keep_ids = {
        key: select_id(ids)
        for key, ids in ids_by_key.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or keep_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_docs", "first", "bits_per_line"), [(3, max, 16), (2, min, 0.01)]
)
def test_matches_brute_force_despite_saturated_bloom_filters(
    spark, many_partitions, min_docs, first, bits_per_line
):
    rng = Random(0)
    line_pool = [" ".join(random_words(rng, 5)) for _ in range(150)]
    line_pool += ["é" * 19, "é" * 20, "É" * 20, "", " " + "é" * 20] * 3

    def make_line():
        text = rng.choice([str, str.upper])(rng.choice(line_pool))
        return rng.choice(["", " ", "\t"]) + text + rng.choice(" \r")

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(100)
    ]
    rows += [
        (100, None),
        (101, ""),
        (None, rows[0][1]),
        rows[1],
        rows[1],
        (2, rows[3][1]),
        (102, "x" * 30 + "\n"),
    ]
    rows += [(103, "\n".join([line_pool[0], "y" * 25] * 20_000))]
    deduped_df = deduplicate_lines(
        make_corpus(spark, rows), 20, min_docs, first is max, bits_per_line
    )
    assert_same_rows(
        collect_rows(deduped_df),
        list(brute_force_line_dedup(rows, 20, min_docs, first)),
    )


@pytest.mark.parametrize(
    ("max_bytes", "false_suspects"), [(1 << 20, 500), (4000, 1500), (8, 49_000)]
)
def test_folded_bloom_filter_has_no_false_negatives(
    spark, many_partitions, max_bytes, false_suspects
):
    ids_df = (
        spark.range(0, 50_000, 1, 5)
        .union(spark.range(0, 1000, 1, 2))
        .union(spark.range(5000).selectExpr("7L"))
    )
    duplicate_filter = build_duplicate_filter(
        ids_df.selectExpr("xxhash64(id) AS hash"), 16, max_bytes
    )
    is_candidate = duplicate_filter.suspects(
        spark.range(50_000).selectExpr("xxhash64(id)").toArrow()[0].to_numpy()
    )
    assert duplicate_filter.folded.nbytes <= max_bytes
    assert is_candidate[:1000].all() and is_candidate[1000:].sum() <= false_suspects
