"""Pipeline from raw documents to training tokens: quality filtering, exact and near deduplication, mixing, encoding.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns, regardless of their names. Null text is treated as empty, a null language or source is a
separate category, rows with a null id are distinguished by their text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.jobs import encode_and_verify, build_training_mix
from riskloom.llm.quality_rules import QualityRules
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.runtime import new_temp_path
from riskloom.sources.tables import read_table, ensure_parallelism, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail the base rules or the thresholds calibrated on the labels table."""
    docs = ensure_parallelism(docs)
    return QualityRules.calibrate(docs, read_table(spark, sf_dir, "labels")).filter(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster."""
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each row is emitted zero, one or two times, with the same id."""
    return build_training_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates.

    Returns doc_id, n_tokens, digests of the token ids and of the decoded text, and the packed token ids.
    """
    return encode_and_verify(ensure_parallelism(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents table. Each stage's output is written to shared storage and read back."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs
