"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir`` is the input
table directory. All but the last return rows of ``docs`` with their columns unchanged. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from aerosift.llm.corpus import read_corpus_table
from aerosift.llm.exact_dedup import drop_exact_duplicates
from aerosift.llm.jaccard_join import drop_near_duplicates
from aerosift.llm.mixing import resample_documents
from aerosift.llm.quality_rules import drop_low_quality
from aerosift.llm.queries import build_standard_mix, build_standard_packing
from aerosift.storage.scratch import Workspace, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including those with null or empty text."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per cluster linked by 0.8 Jaccard similarity on 5-word shingles. Rows with null IDs are kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample whole documents to each source's target weight. Documents with no words are dropped."""
    return resample_documents(docs, build_standard_mix(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled duplicates, and assign each chunk a position in a sequence."""
    return build_standard_packing(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
