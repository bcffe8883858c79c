"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, lpad, sha2

from riskloom.llm import bpe
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.language import identify_languages, build_language_profiles
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.mixing import Mix, cyclic_weights
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.quality_rules import QualityRules
from riskloom.llm.sharding import MAX_SHARD_BYTES, Shards
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.runtime import new_temp_path
from riskloom.sources.tables import read_parallelized, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_FACTOR = 1.5
MAX_COPIES = 2
GOOD_SCORE_THRESHOLD = 0.7


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents.

    Returns doc_id, held_out (true for the 20% excluded from training), lang_pred and score.
    """
    docs = read_parallelized(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs, build_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Sample 1.5x the corpus size, with round-robin source weights 5, 2 and 1 and at most two copies per document."""
    return Mix.draw(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SIZE_FACTOR, MAX_COPIES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix. Returns ``Mix.report``."""
    return build_training_mix(read_parallelized(spark, data_dir, "documents")).report()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page. Returns page_id, url, text and n_chars."""
    texts = extract_main_text(read_parallelized(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, using the 32k-piece vocabulary as a unigram model. Returns doc_id and n_tokens."""
    return count_tokens(
        read_parallelized(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_FILE, tokenizer_dir),
    )


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the 50k vocabulary, then decode them for a round-trip check.

    Returns doc_id, n_tokens, ids_sha256, decoded_sha256 (equal to the SHA-256 of the text) and the packed ids.
    """
    codec = bpe.BytePairCodec.load(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(docs, codec, packed=True, round_trip=True).select(
        "doc_id",
        (length("ids") / bpe.PACKED_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document. Returns doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return encode_and_verify(
        read_parallelized(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case. Returns the result of ``find_exact_duplicates``."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on 75% of the labels.

    Returns doc_id, held_out (true for the 25% whose labels were not used), score and predicted (1 if the score is at
    least ``GOOD_SCORE_THRESHOLD``).
    """
    docs = read_parallelized(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    scores = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards of at most ``max_bytes`` of text. Returns ``Shards.placements``."""
    shards = Shards.plan(read_table(spark, data_dir, "documents"), max_bytes)
    shards.write(out_dir or new_temp_path(spark, "shards"))
    return shards.placements()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents. Returns the result of ``find_near_duplicates``, with hex-encoded fingerprints."""
    components = find_near_duplicates(read_parallelized(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the thresholds calibrated for its language.

    Returns doc_id, the main counts, base_failed, kept and failed_rules (failed calibrated rules, comma-separated).
    """
    docs = read_parallelized(spark, data_dir, "documents")
    results = QualityRules.calibrate(docs, read_table(spark, data_dir, "labels")).judge(
        docs
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)
