"""Queries that run each operator on a directory of stored tables, called as ``query(spark, data_dir)``.

Results contain counts and digests instead of text and token ids, so that runs are cheap to store and compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.llm import personal_data, secret_scan
from aerosift.llm.corpus import read_corpus_table
from aerosift.llm.exact_dedup import find_exact_duplicates
from aerosift.llm.html_extraction import extract_main_text
from aerosift.llm.jaccard_join import find_near_duplicate_components
from aerosift.llm.line_dedup import deduplicate_lines
from aerosift.llm.mixing import (
    Mix,
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
)
from aerosift.llm.packing import pack_documents
from aerosift.llm.quality_classifier import grade_documents, train_grader
from aerosift.llm.quality_rules import evaluate_quality
from aerosift.llm.tokens import tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with cyclic weights 1, 2 and 3, targeting the corpus word count with at most 3 epochs per source."""
    sizes = compute_document_sizes(docs)
    return mix_sources(
        sizes, assign_cyclic_weights(sizes, (1, 2, 3)), share=1, max_epochs=3
    )


def build_standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens and add a checksum of each piece's ``ids``."""
    pieces = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` labels into an ordinal grade: junk < toxic prose < clean prose."""
    prose_grade = F.when(F.col("toxic") > 0, TOXIC_PROSE).when(
        F.col("toxic") == 0, CLEAN_PROSE
    )
    return labels.select(
        "doc_id",
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("quality") > 0, prose_grade)
        .alias("grade"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"),
        shingle_words=4,
        similarity=0.85,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and a text digest for each document after line deduplication.

    Long lines shared by at least three documents are kept only in the document with the largest id.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated = deduplicate_lines(
        docs, min_chars=20, min_docs=3, keep_largest_id=True
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_standard_mix` samples from each document."""
    mix = build_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset that :func:`build_standard_packing` assigns to each document piece."""
    return build_standard_packing(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's grade on the :func:`labels_to_ratings` scale and mark likely clean ones as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_grader(
        docs, labels_to_ratings(read_corpus_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, min_grade=CLEAN_PROSE)


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document."""
    detections = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarise_spans(detections, secret_scan.STRONG_KINDS, added_flag="weak")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    results = evaluate_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *statistics, "base_failed", "kept", "anomaly_score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII detected in each document."""
    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarise_spans(detections, personal_data.KINDS, added_flag="disguised")


def _summarise_spans(
    detections: DataFrame, kinds: Sequence[str], added_flag: str
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans (``added_flag`` is false), plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: ~span[added_flag])
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
