"""Queries that run the corpus operators on a directory of tables, using production settings.

Each query takes ``(spark, data_dir)``. The directory contains ``documents``, ``labels``,
``embeddings`` and ``benchmark`` as ``<table>.parquet``. Texts and token ids are reported as SHA-256
digests to keep results small and comparable between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.llm import bpe
from ledger_lake.llm.boosting import BoostedTrees
from ledger_lake.llm.decontamination import find_leaks
from ledger_lake.llm.embedding_dedup import find_near_duplicate_vectors
from ledger_lake.llm.jaccard import find_near_duplicate_groups
from ledger_lake.llm.language_model import score_texts
from ledger_lake.llm.quality import quality_score, train_quality_model
from ledger_lake.llm.secrets import SECRET_PATTERNS, find_secrets
from ledger_lake.llm.substrings import remove_repeats
from ledger_lake.llm.toxicity import score_toxicity, train_toxicity_model
from ledger_lake.llm.workspace import tune_for_texts

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return tune_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier, holding out a fifth of the labels."""
    labels = _training_labels(spark, data_dir, "quality", _quality_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting examples. Holds out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", held_out)
    )
    scored = docs.select("doc_id", score_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored.select(*_prediction_columns(held_out, TOXICITY_THRESHOLD), "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Holds out a fifth of the labels."""
    score = quality_score(quality_model(spark, data_dir)).alias("score")
    scored = read_table(spark, data_dir, "documents").select("doc_id", score)
    return scored.select(*_prediction_columns(_quality_held_out(), QUALITY_THRESHOLD))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    held_out = _in_fold(0, of=10)
    scores = score_texts(
        read_table(spark, data_dir, "documents"), is_training=~held_out
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label, and its duplicate group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its link count."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), single_spaces=True
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = F.size("leaks").cast("bigint")
    return find_leaks(docs, benchmark).select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *map(span.getField, fields))
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets().alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold``, by CRC-32 of its id modulo ``of``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _quality_held_out() -> Column:
    return _in_fold(0, of=5)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out.alias("held_out"), "score", predicted]
