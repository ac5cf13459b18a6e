import json
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerosift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    plan_directory,
)
from tests.llm.support import ascii_lower, make_corpus, random_words
from tests.support import collect_rows


def colliding(text):
    return F.shiftleft(F.length(text).cast("bigint") % 4, 62)


@pytest.mark.parametrize("hash_text", [F.xxhash64, colliding])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, many_partitions, hash_text
):
    rng = Random(0)
    text_pool = [" ".join(random_words(rng, 4)) for _ in range(100)]
    texts = [
        rng.choice([str, str.upper])(rng.choice(text_pool)) for _ in range(300)
    ] + ["hot"] * 200
    texts += [
        None,
        "",
        " ",
        "É",
        "é",
        "a\0b",
        "a\0c",
        "z" * 300_000 + "a",
        "z" * 300_000 + "b",
        "Z" * 300_000 + "a",
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        make_corpus(spark, texts), bucket_bytes=20_000, hash_text=hash_text
    )
    assert collect_rows(result_df.drop("row")) == sorted(expected)


def test_plan_directory_splits_only_oversized_buckets_and_doubles_as_needed():
    assert plan_directory(np.array([1, 1, 1, 1, 1, 1, 1, 1]), 8).tolist() == [0]
    assert plan_directory(np.array([1, 1, 1, 1, 1, 1, 1, 1]), 4).tolist() == [0, 1]
    assert plan_directory(np.array([1, 1, 1, 1, 3, 3, 1, 1]), 4).tolist() == [
        0,
        0,
        0,
        0,
        1,
        2,
        3,
        3,
    ]
    assert plan_directory(np.array([0, 0, 0, 99]), 4).tolist() == [0, 0, 1, 2]


def test_directory_maps_every_key_to_its_bucket(spark, tmp_path):
    find_exact_duplicates(
        make_corpus(spark, [f"Text {n % 200}" for n in range(400)]),
        str(tmp_path),
        bucket_bytes=10_000,
    )
    directory = json.loads((tmp_path / "directory.json").read_text())
    entries = collect_rows(
        spark.read.parquet(str(tmp_path / "buckets")), "key", "bucket", "group_size"
    )
    assert len(entries) == 200 and len(set(directory)) > 8
    assert all(
        (directory[key % 2**64 * len(directory) >> 64], 2) == (bucket, size)
        for key, bucket, size in entries
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (-1, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (1, "c"),
        (1, "C"),
        (1, "d"),
    ]
    docs_df = make_corpus(spark, [*rows, (2, None), (3, "")])
    expected = [(None, None, 2), (-1, -1, 2), (1, 1, 1), (1, 1, 3), (3, 3, 2)]
    assert (
        collect_rows(
            find_exact_duplicates(docs_df).filter("kept"),
            "doc_id",
            "keep_id",
            "group_size",
        )
        == expected
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id", F.lower("text")) == [
        (None, "b"),
        (-1, "a"),
        (1, "c"),
        (1, "d"),
        (3, ""),
    ]
