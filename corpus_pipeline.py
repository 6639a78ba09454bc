"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
``data_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the
last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.llm import bpe
from ledger_lake.llm.decontamination import drop_leaks
from ledger_lake.llm.jaccard import drop_near_duplicates
from ledger_lake.llm.quality import quality_score
from ledger_lake.llm.queries import (
    QUALITY_THRESHOLD,
    load_multilingual_vocabulary,
    quality_model,
    read_table,
)
from ledger_lake.llm.secrets import find_secrets, redact
from ledger_lake.session import build_session
from ledger_lake.sources.scratch import Scratch, materialize, temporary_results


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    The score depends only on the text, so duplicates get the same result. Null text is treated as
    empty. The threshold is inclusive. If there are no labels, all rows are kept.
    """
    return docs.filter(
        quality_score(quality_model(spark, data_dir)) >= QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group (lowest ID, nulls last).

    Rows whose text is null or has no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the modified rows.

    No rows are dropped. Rows with no secrets or no text pass through unchanged.
    """
    redacted = docs.select(
        F.struct("*").alias("row"), redact(F.col("text"), find_secrets())
    )
    redacted = redacted.toDF("row", "text")
    text = F.col("text")
    is_changed = text != F.col("row.text")
    n_chars = F.when(is_changed, F.length(text)).otherwise(F.col("row.n_chars"))
    updated_row = F.col("row").withField("text", text).withField("n_chars", n_chars)
    return redacted.select(updated_row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``n_bytes``.

    ``n_bytes`` is the length of the decoded tokens. Null or empty text produces no tokens.
    """
    return bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.length("decoded").cast("bigint").alias("n_bytes"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))


def main() -> None:
    """Run the pipeline from the command line, and write the tokens to a new Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder to create")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_results(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
