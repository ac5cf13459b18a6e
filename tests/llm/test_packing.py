from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerosift.llm.packing import pack_best_fit, pack_documents
from aerosift.llm.queries import TOKENIZER_FILE
from aerosift.llm.tokens import Encoder, tokenizer_path
from aerosift.storage.scratch import Workspace
from tests.llm.support import make_corpus, random_words
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_same_token_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \t\n'sdlle1.é "), min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_token_ids_match_for_common_characters_full_vocabulary_and_long_inputs(
    encoders,
):
    texts = [f"a{c}a {c}{c} 1{c}. {c} \n{c}" for c in map(chr, range(0x2100))]
    texts += encoders[1].decode_batch(
        [[token_id] for token_id in range(encoders[1].get_vocab_size())]
    )
    assert_same_token_ids(
        encoders, [*texts, "", "a <|endoftext|> b", "ab" * 100_000, " " * 200_000 + "x"]
    )


def test_token_ids_match_at_text_and_whitespace_boundaries(encoders):
    affixes = [
        "",
        " ",
        "  ",
        "\n",
        " \n ",
        "\r\n",
        "\xa0",
        "\u2003 ",
        "\x85",
        "'",
        "s",
        "é",
        "1",
        "<|endoftext|>",
    ]
    assert_same_token_ids(
        encoders,
        [
            f"{first}{second}it{third}"
            for first, second, third in product(affixes, repeat=3)
        ],
    )
    assert_same_token_ids(
        encoders,
        [
            f"it{first}{second}{third}"
            for first, second, third in product(affixes, repeat=3)
        ],
    )
    assert_same_token_ids(encoders, ["", ""])


def count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert sequence_lengths[sequence_id] == offset
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize(
    "choices", [range(1, 128), range(26, 54), [1] * 40 + [2, 3, 5, 8, 13], [64, 65, 63]]
)
def test_packing_efficiency_is_close_to_sequential_best_fit(
    spark, many_partitions, choices
):
    lengths = Random(0).choices(choices, k=2000)
    chunks_df = make_df(spark, "number bigint, length bigint", list(enumerate(lengths)))
    with Workspace(spark) as workspace:
        packed_df = pack_best_fit(
            chunks_df.selectExpr("*", "xxhash64(number) AS draw"), 128, workspace
        ).join(chunks_df, "number")
        placements = collect_rows(packed_df, "number", "sequence", "offset", "length")
    assert [chunk_id for chunk_id, *_ in placements] == list(range(2000))
    assert count_sequences(
        [placement[1:] for placement in placements], 128
    ) <= 1.005 * sequential_best_fit(lengths, 128)


def test_packed_chunks_reassemble_into_original_documents(spark):
    texts = [
        None,
        "",
        "a" + " a" * 14,
        "a" + " a" * 15,
        "a" + " a" * 30,
        " ".join(random_words(Random(0), 3000)),
        "é 😀",
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    packed_df = pack_documents(
        make_corpus(spark, rows), tokenizer_path(TOKENIZER_FILE), 16, 2
    )
    count_sequences(collect_rows(packed_df, "sequence_id", "offset", "length"), 16)

    tokens_by_doc = defaultdict(list)
    for doc_id, chunk_index, start, length, ids in collect_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ):
        assert 4 * length == len(ids) and (
            chunk_index == 0 or (length, start) == (16, len(tokens_by_doc[doc_id]))
        )
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    assert tokens_by_doc == expected
    assert collect_rows(
        packed_df.filter("doc_id IN (2, 3)"), "doc_id", "piece", "length"
    ) == [(2, 0, 16), (3, 0, 1), (3, 1, 16)]
