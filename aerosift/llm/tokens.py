"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from aerosift.llm.corpus import doc_id, iter_text_slices, sanitize_text
from aerosift.llm.words import to_list_array, utf8_bytes

_ID_TYPE = np.dtype("<u4")
# Pre-tokenization regex for byte-level BPE. The group can be matched in one step, without backtracking.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Characters outside Latin, basic Greek and Cyrillic, and common punctuation. tiktoken and tokenizers may be built on
# different Unicode versions and could classify these characters differently.
_FAST_PATH_UNSUPPORTED_CHAR = (
    r"[^\t\n\r -~\x{A0}-\x{24F}\x{391}-\x{3C9}\x{400}-\x{45F}\x{2010}-\x{2027}\x{20AC}]"
)
# The first or last word of a text could merge with an adjacent word when words are concatenated.
_UNSAFE_WORD_BOUNDARY = r"^[^ \n]|[\s\x{A0}]$"
# Rank-based merging takes quadratic time in the word length.
_MAX_WORD_LENGTH = 1024
# Larger slices have a higher share of duplicate words, which are encoded only once.
_SLICE_BYTES = 4 << 20

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode texts to token ids using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE never merges a word with the whitespace after it, so each distinct word in a batch is encoded
    once and the ids are concatenated per text. It also merges by rank, so ``tiktoken`` produces the same ids several
    times faster and is used as a fast path. Unsupported words fall back to ``tokenizers``, as do whole texts for any
    other type of tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self._general = Tokenizer.from_str(definition)
        config = json.loads(definition)
        added_token_patterns = (
            rf"\Q{token['content']}\E" for token in config["added_tokens"]
        )
        self._unusual = "|".join(
            [_FAST_PATH_UNSUPPORTED_CHAR, _UNSAFE_WORD_BOUNDARY, *added_token_patterns]
        )
        self._by_rank: tiktoken.Encoding | None = None
        if ranks := _extract_merge_ranks(config):
            self._by_rank = tiktoken.Encoding(
                "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.array(
                [len(token) for token in sorted(ranks, key=ranks.get)]
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        if self._by_rank:
            words, counts = _pretokenize(texts)
            distinct = words.dictionary_encode()
            packed = pc.binary_join(
                to_list_array(
                    self._encode_words(distinct.dictionary).take(distinct.indices),
                    counts,
                ),
                b"",
            )
        else:
            packed = self._encode_each(texts)
        return [np.frombuffer(ids, _ID_TYPE) for ids in packed.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
        needs_fallback = pc.or_(
            pc.match_substring_regex(words, self._unusual), is_long
        ).to_numpy(zero_copy_only=False)
        encoded = self._encode_together(
            words.filter(~needs_fallback)
        ), self._encode_each(words.filter(needs_fallback))
        indices = (
            np.where(
                needs_fallback,
                len(encoded[0]) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode fast-path words in a single ``tiktoken`` call and return each word's token ids as bytes."""
        data, ends = utf8_bytes(words)
        ids = self._by_rank.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(_ID_TYPE)
        id_ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), ends, side="right")
        return _array_from_offsets(
            ids, _ID_TYPE.itemsize * np.append(0, id_ends), pa.large_binary()
        ).cast(pa.binary())

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._general.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, _ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return the encoder shared by all tasks in a Python worker."""
    return Encoder(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the flattened words and the word count per text.

    Splits occur only after a character known not to be whitespace: printable ASCII, or U+00C0 to U+07FF.
    """
    data, ends = utf8_bytes(texts)
    can_end_word = (data > ord(" ")) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = can_end_word[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[0] = is_boundary[ends] = True
    offsets = np.flatnonzero(is_boundary)
    return _array_from_offsets(data, offsets, pa.large_string()), np.diff(
        np.searchsorted(offsets, ends), prepend=0
    )


def _array_from_offsets(
    data: np.ndarray, byte_offsets: np.ndarray, large_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(large_type, len(byte_offsets) - 1, buffers)


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks. Return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [config[name] for name in ("normalizer", "truncation", "padding")] + [
        pre_tokenizer.get("add_prefix_space")
    ]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        options += [
            token["lstrip"],
            token["rstrip"],
            token["content"].split() != [token["content"]],
        ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if any(options) or tokenizer_type != ("BPE", "ByteLevel", True):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"][token] for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None

    # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    mergeable_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_tokens)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in mergeable_tokens
    }


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` index, ``start`` offset, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so an empty text yields one token. Documents longer than
    ``max_tokens`` are split into full-length pieces, except that the first may be shorter. ``start`` and ``length``
    are in tokens, and ``ids`` holds little-endian uint32 values. Every row is treated as a document, even with a null
    or duplicate id. The tokenizer file only needs to exist on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([eos_token_id], _ID_TYPE)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch, _SLICE_BYTES)
        ):
            encoder = _get_cached_encoder(definition)
            pieces = []
            for document_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                ids = np.concatenate([ids, eos], dtype=_ID_TYPE)
                for piece_index, stop in enumerate(
                    range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
                ):
                    start = max(0, stop - max_tokens)
                    pieces.append(
                        (
                            document_id,
                            piece_index,
                            start,
                            stop - start,
                            ids[start:stop].tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECE_SCHEMA)
    )
