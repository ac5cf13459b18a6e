"""Tests for the built-in queries and the pipeline, using the stored tables and edge-case inputs."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape
from random import Random

import pytest

import corpus_pipeline
from aerosift.llm import queries, queries_sql
from aerosift.llm.corpus import SCHEMAS, read_corpus_table
from aerosift.storage.scratch import materialize
from tests.llm.support import make_corpus, random_words
from tests.llm.test_packing import count_sequences, sequential_best_fit
from tests.support import assert_matches_sql, make_df, collect_rows

REFERENCE_SQL = {
    queries.ngram_jaccard_join: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.line_dedup: queries_sql.DEDUPLICATED_LINES,
    queries.exact_dedup: queries_sql.EXACT_DUPLICATE_GROUPS,
}
QUERIES_WITHOUT_SQL = [
    queries.html_extraction,
    queries.source_mixing,
    queries.best_fit_packing,
    queries.quality_classifier,
    queries.secret_scans,
    queries.quality_rules,
    queries.personal_data_spans,
    corpus_pipeline.run,
]


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), REFERENCE_SQL[query], data_dir, tables=SCHEMAS
    )


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_tables_produce_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_html_extraction_returns_article_text_for_stored_pages(spark, data_dir):
    expected = []
    for page_id, html in collect_rows(
        read_corpus_table(spark, data_dir, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", (html or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_rows(
            queries.html_extraction(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_span_digests_exclude_obfuscated_and_weak_spans(spark, tmp_path):
    # The address and the credential are synthetic.
    documents = [
        {"doc_id": 0, "text": "1.2.3.4@a.example b[at]c.example user=jo token=abcdef"},
        {"doc_id": 1},
    ]
    input_dir = write_tables(spark, tmp_path, documents=documents)
    empty_digest = sha256(b"").hexdigest()
    assert collect_rows(queries.personal_data_spans(spark, input_dir)) == [
        (
            0,
            1,
            1,
            0,
            0,
            sha256(b"email:0:17,ip:0:7").hexdigest(),
            "email:0:17,ip:0:7,email:18:32",
        ),
        (1, 0, 0, 0, 0, empty_digest, ""),
    ]
    assert collect_rows(queries.secret_scans(spark, input_dir)) == [
        (0, 1, 0, 0, sha256(b"assign:41:53").hexdigest(), "user:33:40,assign:41:53"),
        (1, 0, 0, 0, empty_digest, ""),
    ]


def test_pipeline_packs_stored_documents_efficiently(spark, data_dir):
    chunks = collect_rows(
        corpus_pipeline.run(spark, data_dir),
        "sequence_id",
        "offset",
        "length",
        "ids",
        "ids_crc32",
    )
    assert all(zlib.crc32(ids) == checksum for *_, ids, checksum in chunks)
    num_sequences = count_sequences([chunk[:3] for chunk in chunks], 1024)
    assert num_sequences <= 1.005 * sequential_best_fit(
        [chunk[2] for chunk in chunks], 1024
    )


def test_each_stage_consumes_previous_stage_output(spark, empty_dir):
    rng = Random(0)
    text_a, text_b, text_c = (" ".join(random_words(rng, 200)) for _ in range(3))
    rows = [
        (1, text_a, "a"),
        (2, text_a.title(), "a"),
        (2, text_a.title(), "a"),
        (3, text_b, None),
        (4, text_b + " more", "a"),
    ]
    docs_df = make_corpus(
        spark,
        [
            *rows,
            (None, text_c, "a"),
            (5, None, "a"),
            (6, "", "a"),
            (7, "spam " * 100_000, "a"),
        ],
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_schema, docs_df = docs_df.schema, materialize(
            stage(spark, docs_df, empty_dir)
        )
        assert docs_df.schema == input_schema
        ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")])
    assert ids_by_stage[:3] == [[None, 1, 2, 2, 3, 4], [None, 2, 3, 4], [None, 2, 3]]
    assert ids_by_stage[3] in ([None, 3, 3], [2, 3, 3])
    first_chunks_df = corpus_pipeline.pack_into_sequences(
        spark, docs_df, empty_dir
    ).filter("piece = 0")
    assert Counter(
        doc_id for (doc_id,) in collect_rows(first_chunks_df, "doc_id")
    ) == Counter(ids_by_stage[3])
