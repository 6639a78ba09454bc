"""Run one job on a lake. Every command is safe to repeat, so a scheduler may simply retry it.

Commands that protect personal data read the secret key from the environment variable
LEDGER_LAKE_SECRET, so that it appears neither in process lists nor in Spark's settings.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from ledger_lake.errors import LakeError
from ledger_lake.functions.pii import SecretKey
from ledger_lake.maintenance import backfill, compaction, recall, retention
from ledger_lake.marts import MARTS, Warehouse, write_marts
from ledger_lake.plans import daily, ingest, load, marks, publish, quarantine, transform
from ledger_lake.plans.cleanse import ALLOWED_ACCOUNT_TYPES
from ledger_lake.privacy.erasure import erase_customers
from ledger_lake.privacy.rotation import rotate_key
from ledger_lake.quality.headers import header_drift
from ledger_lake.quality.profile import inspect_table
from ledger_lake.session import build_session, size_tasks
from ledger_lake.sources import catalog
from ledger_lake.sources.catalog import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledger_lake.sources.files import size
from ledger_lake.sources.lake import Lake
from ledger_lake.sources.replay import following
from ledger_lake.sources.scratch import temporary_results
from ledger_lake.sources.tables import DEFAULT_BUCKETS
from ledger_lake.streaming import alerts, totals, waiting
from ledger_lake.streaming.runner import DEFAULT_BATCH_BYTES

SECRET_VARIABLE = "LEDGER_LAKE_SECRET"
NEW_SECRET_VARIABLE = "LEDGER_LAKE_NEW_SECRET"

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected job. Exit with a one-line message on ``LakeError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"ledger-lake {args.command}")
    lake = Lake(spark, args.lake.rstrip("/"), buckets=args.buckets)
    size_tasks(spark, size(spark, f"{lake.root}/{catalog.STAGING}"))
    try:
        with temporary_results(lake.spark):
            args.job(lake, args)
    except LakeError as exc:
        raise SystemExit(f"ledger-lake {args.command}: {exc}") from exc


def _run_daily(lake: Lake, args: Namespace) -> None:
    """Ingest, cleanse and publish, retrying a stage that fails."""
    run_pipeline = daily.run_daily_incremental if args.incremental else daily.run_daily
    run_pipeline(
        lake,
        args.landing,
        args.run_time,
        _key(lake),
        args.account_types,
        args.retries,
        timedelta(minutes=args.retry_minutes),
    )


def _ingest(lake: Lake, args: Namespace) -> None:
    """Copy the rows of new CSV files into staging, exactly once."""
    if args.after_marks:
        files = marks.ingest_after_watermarks(lake, args.landing, args.run_time)
        files.groupBy("table_name", "new_mark", "taken").count().show(truncate=False)
    else:
        ingest.ingest_all(lake, args.landing, args.run_time)


def _headers(lake: Lake, args: Namespace) -> None:
    """Record where the headers of the landing files depart from the declared fields."""
    drift = lake.save(
        catalog.QUARANTINE, "header_drift", header_drift(lake.spark, args.landing)
    )
    drift.groupBy("feed", "drift").count().show(truncate=False)


def _quarantine(lake: Lake, args: Namespace) -> None:
    """Keep the raw text of the lines of new CSV files that cannot be read in full."""
    quarantine.quarantine_malformed_lines(lake, args.landing)


def _cleanse(lake: Lake, args: Namespace) -> None:
    """Rebuild the cleansed tables from staging."""
    key, types = _key(lake), args.account_types
    transform.rebuild_cleansed_layer(lake, args.run_time, key, types).show(
        truncate=False
    )


def _load(lake: Lake, args: Namespace) -> None:
    """Rebuild the star schema in place from the cleansed tables, and check its keys."""
    load.load_star(lake, args.run_time).show(truncate=False)


def _publish(lake: Lake, args: Namespace) -> None:
    """Build the star as a new release, and switch readers over to it in one step."""
    release = publish.publish_star(lake, args.run_time)
    log.info("release %d is current: %s", release.number, release.lake.root)


def _report(lake: Lake, args: Namespace) -> None:
    """Write reports, audits or scores to the marts layer."""
    key = _key(lake) if os.environ.get(SECRET_VARIABLE) else None
    write_marts(Warehouse(lake, args.run_time, key), args.names)


def _update_live_tables(lake: Lake, args: Namespace) -> None:
    """Bring the live totals, positions and alerts up to date with staging."""
    rate_limited = following(
        lake, "totals", ACCOUNTS, TRANSACTIONS, batch_bytes=args.batch_bytes
    )
    with rate_limited as (accounts, transactions):
        totals.maintain_daily_totals(lake, transactions, args.run_time)
        totals.maintain_account_positions(lake, accounts, transactions, args.run_time)
    # Buffering and burst detection depend on load order, so the backlog is not split into batches.
    with following(lake, "watch", ACCOUNTS, TRANSACTIONS) as (accounts, transactions):
        waiting.PendingTransactionBuffer(lake).run(accounts, transactions)
        alerts.watch_feed_health(lake, transactions)
        alerts.DebitBurstDetector(lake).run(transactions)


def _inspect(lake: Lake, args: Namespace) -> None:
    """Show a table's columns, row count and nulls, and ten of its rows."""
    column_stats, preview = inspect_table(lake, args.layer, args.table)
    column_stats.show(len(preview.columns), truncate=False)
    preview.show(truncate=False)


def _backfill(lake: Lake, args: Namespace) -> None:
    """Rebuild the fact for a range of days, after a change of the admitted account types."""
    backfill.backfill_fact(
        lake,
        lake.staged(ACCOUNTS),
        lake.table(catalog.INT_TRANSACTIONS).read(),
        args.account_types,
        args.first_day,
        args.last_day,
        args.run_time,
    )


def _recall(lake: Lake, args: Namespace) -> None:
    """Withdraw faulty files from every layer, falling back on each record's other deliveries."""
    recall.recall_files(lake, args.files, args.run_time, _key(lake), args.account_types)


def _purge(lake: Lake, args: Namespace) -> None:
    """Delete the old staged rows that no rebuild needs."""
    file_stats = retention.purge_staging(lake, args.cut_off, args.account_types)
    file_stats.groupBy("table_name").sum().show(truncate=False)


def _compact(lake: Lake, args: Namespace) -> None:
    """Merge the small files of the fact."""
    compacted = compaction.compact(
        lake.table(catalog.FACT_TRANSACTIONS), args.file_bytes
    )
    log.info("compacted %d partitions", len(compacted))


def _erase(lake: Lake, args: Namespace) -> None:
    """Erase customers' personal data, and keep them out of later loads."""
    receipts = erase_customers(lake, lake.spark.read.parquet(args.requests))
    log.info("%d customers have a receipt", receipts.count())


def _rotate_key(lake: Lake, args: Namespace) -> None:
    """Hash names anew under the key in LEDGER_LAKE_NEW_SECRET, and store a map of the hashes."""
    keys = _key(lake), _key(lake, NEW_SECRET_VARIABLE)
    rotate_key(lake, lake.staged(CUSTOMERS), *keys, args.run_time)


def _key(lake: Lake, env_var: str = SECRET_VARIABLE) -> SecretKey:
    if not os.environ.get(env_var):
        raise LakeError(f"set {env_var} to the secret key that protects personal data")
    return SecretKey(lake.spark, os.environ[env_var])


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    common_parser, landing_parser, types_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    common_parser.add_argument(
        "--lake", required=True, help="the root folder of the lake"
    )
    common_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the ISO time that the run counts as, in UTC unless it names a zone (default: now)",
    )
    common_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="the folders of a customer or account table that is built anew (default: %(default)s)",
    )
    landing_parser.add_argument(
        "--landing", required=True, help="the folder in which CSV files arrive"
    )
    types_parser.add_argument(
        "--account-types",
        type=lambda text: [
            account_type.strip() for account_type in text.lower().split(",")
        ],
        default=",".join(ALLOWED_ACCOUNT_TYPES),
        help="the account types to admit (default: %(default)s)",
    )

    parser = ArgumentParser(prog="ledger-lake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_kwargs = {"help": job.__doc__, "description": job.__doc__}
        subparser = subparsers.add_parser(
            name, parents=[common_parser, *parents], **help_kwargs
        )
        subparser.set_defaults(job=job)
        return subparser

    add_arg = add_command(
        "daily", _run_daily, landing_parser, types_parser
    ).add_argument
    add_arg(
        "--incremental",
        action="store_true",
        help="merge the new loads instead of rebuilding",
    )
    add_arg(
        "--retries",
        type=int,
        default=daily.RETRIES,
        help="per stage (default: %(default)s)",
    )
    minutes = daily.RETRY_DELAY / timedelta(minutes=1)
    add_arg(
        "--retry-minutes",
        type=float,
        default=minutes,
        help="the pause (default: %(default)s)",
    )

    add_arg = add_command("ingest", _ingest, landing_parser).add_argument
    add_arg(
        "--after-marks",
        action="store_true",
        help="take the files named after the last one taken",
    )

    add_command("headers", _headers, landing_parser)
    add_command("quarantine", _quarantine, landing_parser)
    add_command("cleanse", _cleanse, types_parser)
    add_command("load", _load)
    add_command("publish", _publish)

    add_arg = add_command("report", _report).add_argument
    add_arg(
        "names", nargs="+", choices=MARTS, metavar="NAME", help="any of: %(choices)s"
    )

    add_arg = add_command("watch", _update_live_tables).add_argument
    add_arg(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="of totals and positions",
    )

    add_arg = add_command("inspect", _inspect).add_argument
    add_arg("layer", help="such as staging, cleansed, curated or marts")
    add_arg("table", help="such as fact_transactions")

    add_arg = add_command("backfill", _backfill, types_parser).add_argument
    add_arg("first_day", type=date.fromisoformat, help="as yyyy-mm-dd")
    add_arg("last_day", type=date.fromisoformat, help="as yyyy-mm-dd, included")

    add_arg = add_command("recall", _recall, types_parser).add_argument
    add_arg("files", nargs="+", metavar="FILE", help="the bare name of a staged file")

    add_arg = add_command("purge", _purge, types_parser).add_argument
    add_arg(
        "cut_off",
        type=_parse_timestamp,
        help="the ISO time before which a staged row counts as old",
    )

    add_arg = add_command("compact", _compact).add_argument
    add_arg(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size to aim for",
    )

    add_arg = add_command("erase", _erase).add_argument
    add_arg("requests", help="a Parquet table of customer_id and requested_at")

    add_command("rotate-key", _rotate_key)
    return parser
