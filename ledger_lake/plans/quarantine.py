"""Quarantine the raw text of malformed CSV lines.

Ingestion sets unparseable values to null and drops extra fields. This job records what was lost
and why, so that a correction can be requested from the sender.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.functions.text import first_matching_label
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.privacy.receipts import without_erased
from ledger_lake.sources.catalog import (
    CUSTOMERS,
    FEEDS,
    LOAD,
    QUARANTINE,
    Feed,
    TableSpec,
)
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.landing import (
    parse_csv_line,
    feed_name,
    create_stream_reader,
    parse_cell,
    read_lines,
    split_files,
)
from ledger_lake.sources.scratch import Scratch
from ledger_lake.streaming.runner import batch_load_name, run_available_now

MALFORMED_LINES = TableSpec(
    QUARANTINE,
    "faulty_lines",
    dict.fromkeys(("feed", "source_file", "line", "reason", LOAD), "string"),
    partition_by=(LOAD,),
)

_QUOTED_FIELD_PATTERN = r'(?s)(?<![^,])"(?:[^"\\]++|\\.)*+"'


def quarantine_malformed_lines(
    lake: Lake, landing_dir: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Append malformed lines from new files to the quarantine table, with the first failed rule.

    ``field_count``: the number of fields differs from the file's header. ``bad_number`` and
    ``bad_date``: a non-empty value cannot be parsed as its declared type.
    """
    table = lake.log(MALFORMED_LINES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with split_files(batch_df) as csv, Scratch(lake.spark) as scratch:
            expected_counts = csv.headers.select(
                "path", _field_count().alias("expected_fields")
            )
            malformed_df = (
                lookup_join(csv.body, scratch.keep(expected_counts), "path", "inner")
                .withColumn("feed", feed_name(F.col("source_file"), feeds))
                .withColumn("reason", _rejection_reason(feeds))
                .filter(F.col("reason").isNotNull())
            )
            table.add_load(
                batch_load_name(batch_id),
                without_erased(lake, malformed_df, extract_customer_id()),
            )

    lines = read_lines(create_stream_reader(lake.spark), landing_dir, feeds)
    run_available_now(lines, lake, "quarantine", process_batch, [table])


def extract_customer_id() -> Column:
    """Extract the raw id from a quarantined customer line, or return null for other feeds."""
    return F.when(
        F.col("feed") == CUSTOMERS.name, parse_csv_line(CUSTOMERS)[CUSTOMERS.key]
    )


def _field_count() -> Column:
    return F.size(F.split(F.regexp_replace("line", _QUOTED_FIELD_PATTERN, ""), ","))


def _rejection_reason(feeds: Sequence[Feed]) -> Column:
    rules = [("field_count", _field_count() != F.col("expected_fields"))]
    for feed in feeds:
        raw_fields = parse_csv_line(feed)
        for name, data_type in feed.fields.items():
            if data_type != "string":
                parse_failed = (
                    raw_fields[name].isNotNull()
                    & parse_cell(raw_fields[name], data_type).isNull()
                )
                reason = "bad_date" if data_type == "date" else "bad_number"
                rules.append((reason, (F.col("feed") == feed.name) & parse_failed))
    return first_matching_label(rules)
