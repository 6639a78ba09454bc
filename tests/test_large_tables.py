"""Shuffle and write metrics for jobs when no table can be broadcast. All data is synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledger_lake import session
from ledger_lake.crosscheck import build_relation_sql
from ledger_lake.errors import OutputValidationError
from ledger_lake.extract import TABLES, Extract
from ledger_lake.maintenance import backfill, merge, repair
from ledger_lake.maintenance.compaction import compact
from ledger_lake.monitoring.patterns import detect_recurring_payments
from ledger_lake.monitoring.queries import recurring_payments
from ledger_lake.operators import lookup
from ledger_lake.operators.upsert import classify_changes
from ledger_lake.plans import cleanse, load, queries, star
from ledger_lake.privacy.erasure import erase_customers
from ledger_lake.reports.balances import find_overdrafts
from ledger_lake.reports.queries import monthly_account_balances, overdraft_episodes
from ledger_lake.sources import catalog
from ledger_lake.sources.catalog import ACCOUNTS, FACT_TRANSACTIONS, FEEDS, TRANSACTIONS
from ledger_lake.sources.scratch import Scratch, materialize
from ledger_lake.streaming.queries import stream_int_transactions
from tests.bank import (
    NOW,
    arrow_table,
    collect_multiset,
    data_files,
    expected_multiset,
    march_timestamp,
    row,
    staged_table,
)
from tests.comparison import assert_same_rows, run_sql

ROWS, PARTIES = 20_000, 500
# Total size in bytes of one hex key column across all transactions. A fact row has four such keys.
SINGLE_KEY_BUCKET_COUNT = 64 * ROWS


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two days of transactions: 1% are corrected by a later file and 2% are orphaned."""
    transactions = [
        row(
            f"T{n}",
            account_id=str(n % (PARTIES + 10)),
            transaction_date=f"2025-03-0{1 + 2 * n // ROWS}",
            amount=n % 997 - 400,
        )
        for n in range(ROWS)
    ]
    correction = {
        "ingestion_timestamp": march_timestamp(12),
        "source_file": "t_20250311_1.csv",
        "amount": 601,
    }
    transactions += [original | correction for original in transactions[::100]]
    parties = [row(str(n), customer_id=str(n)) for n in range(PARTIES)]
    extract_dir = tmp_path_factory.mktemp("extract")
    for name, columns in TABLES.items():
        pq.write_table(arrow_table(columns, []), extract_dir / f"{name}.parquet")
    for feed, rows in zip(FEEDS, (parties, parties, transactions)):
        path = extract_dir / f"{feed.staging.name}.parquet"
        pq.write_table(staged_table(feed, rows), path, row_group_size=1000)
    return str(extract_dir)


@pytest.fixture
def extract(spark, data_dir, no_broadcast, setting, monkeypatch) -> Extract:
    setting("spark.sql.shuffle.partitions", "2")
    # Shrink the Bloom filter so it produces false positives, as a saturated one does.
    monkeypatch.setattr(lookup, "_SIEVE_WORDS", 64)
    return Extract(spark, data_dir)


@pytest.fixture
def fact(extract):
    """Write the extract's dimensions and return its fact table, initialized for merges."""
    merge.start_fact(
        extract.lake, extract.staged(TRANSACTIONS), extract.write_dimensions(), NOW
    )
    return extract.lake.table(FACT_TRANSACTIONS)


@pytest.fixture
def measured(spark, tmp_path, setting):
    """Return a context manager that collects task metrics from the Spark event log.

    The metrics are populated on exit: ``shuffled`` (shuffle bytes written), ``written``
    (output bytes) and ``most_rows`` (maximum rows read by a single task).
    """
    setting("spark.sql.maxPlanStringLength", "100")
    setting("spark.sql.ui.explainMode", "simple")

    @contextmanager
    def collect_metrics():
        log_dir = tmp_path / "events"
        context = spark._jsc.sc()
        jvm = spark._jvm
        log_dir.mkdir()
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        metrics = Counter()
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_text().splitlines():
            if task := json.loads(line).get("Task Metrics"):
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["written"] += task["Output Metrics"]["Bytes Written"]
                rows_read = task["Input Metrics"]["Records Read"]
                rows_read += task["Shuffle Read Metrics"]["Total Records Read"]
                metrics["most_rows"] = max(metrics["most_rows"], rows_read)

    return collect_metrics


def test_merge_shuffles_only_moved_or_relinked_rows(bank, extract, fact, measured):
    batch = bank.transactions(
        row("T1", march_timestamp(20), transaction_date="2025-03-02"), row("new")
    )
    late_accounts = cleanse.cleanse_accounts(bank.accounts(row(str(PARTIES))), NOW)
    links = materialize(
        star.build_account_links(
            extract.accounts.union(late_accounts), extract.customers
        )
    )
    relinkable = materialize(
        extract.transactions.filter(F.col("account_id") == str(PARTIES))
    )
    with measured() as metrics, Scratch(extract.spark) as scratch:
        merge.FactMerge(extract.lake, batch, NOW, scratch).write(links, relinkable)
    assert metrics["shuffled"] < SINGLE_KEY_BUCKET_COUNT

    rebuilt = cleanse.cleanse_transactions(
        extract.staged(TRANSACTIONS).union(batch), NOW
    )
    assert collect_multiset(fact.read()) == collect_multiset(
        star.build_transaction_fact(rebuilt, links, NOW)
    )


def test_classify_changes_does_not_shuffle_inserts(spark, no_broadcast, measured):
    after = spark.range(ROWS).withColumn(
        "value", F.sha2(F.col("id").cast("string"), 256)
    )
    before = after.filter("id < 2").withColumn(
        "value", F.when(F.col("id") == 0, F.col("value"))
    )
    with measured() as metrics:
        changes = classify_changes(before, after, "id").toArrow()["change"].to_pylist()
    assert Counter(changes) == {"unchanged": 1, "updated": 1, "inserted": ROWS - 2}
    assert metrics["shuffled"] < SINGLE_KEY_BUCKET_COUNT / 10


def test_repair_shuffles_only_rows_with_missing_keys(bank, extract, fact, measured):
    late_accounts = cleanse.cleanse_accounts(bank.accounts(row(str(PARTIES))), NOW)
    extract.lake.table(catalog.DIM_ACCOUNTS).append(
        star.account_dimension(late_accounts)
    )
    transactions = extract.stored_transactions
    with measured() as metrics:
        repair.repair_missing_keys(extract.lake, transactions, NOW)
    assert metrics["shuffled"] < SINGLE_KEY_BUCKET_COUNT / 2
    links = load.read_account_links(extract.lake)
    assert collect_multiset(fact.read()) == collect_multiset(
        star.build_transaction_fact(transactions, links, NOW)
    )


def test_compaction_rewrites_small_partitions_in_parallel_and_splits_large_ones(
    spark, lake, measured
):
    table = lake.table(
        catalog.TableSpec("marts", "keys", {"id": "string", "day": "int"}, ("day",))
    )
    df = spark.range(ROWS, numPartitions=4).selectExpr(
        "sha2(string(id), 256) AS id", "int(least(id % 20, 16)) AS day"
    )
    table.overwrite(df, rebalance=False)
    with measured() as metrics:
        assert len(compact(table, target_bytes=100_000)) == 17
    assert collect_multiset(table.read()) == collect_multiset(df)
    assert metrics["shuffled"] < SINGLE_KEY_BUCKET_COUNT / 2
    assert metrics["most_rows"] < ROWS * 3 / 4
    assert Counter(map(len, data_files(table.path).values())) == {1: 16, 2: 1}


def test_integrity_report_shuffles_hash_keys_at_half_their_hex_size(spark, measured):
    def build_keys(*names: str):
        hashes = (
            F.sha2(F.concat(F.lit(name), "id"), 256).alias(name) for name in names
        )
        return spark.range(ROWS, numPartitions=2).select("id", *hashes)

    fact = build_keys("dim_account_id", "dim_customer_id").selectExpr(
        "string(id) AS transaction_id",
        "if(id = 0, upper(dim_account_id), dim_account_id) AS dim_account_id",
        "dim_customer_id",
        "string(NULL) AS dim_date_id",
        "string(NULL) AS dim_transaction_type_id",
        "decimal(1) AS amount",
    )
    party_dims = (build_keys(spec.key) for spec in catalog.DIMENSIONS[:2])
    empty_dims = (build_keys(spec.key).limit(0) for spec in catalog.DIMENSIONS[2:])
    with measured() as metrics:
        report = load.build_integrity_report(
            star.StarSchema(*party_dims, *empty_dims, fact)
        )
        actual = collect_multiset(report, "table_name", "used_rows", "dangling_keys")
    assert actual > expected_multiset(
        ("dim_accounts", ROWS - 1, 1), ("dim_customers", ROWS, 0)
    )
    assert metrics["shuffled"] < 6 * SINGLE_KEY_BUCKET_COUNT


def test_backfill_shuffles_rows_without_hash_keys(extract, fact, measured):
    before = collect_multiset(fact.read())
    transactions = extract.stored_transactions
    accounts = extract.staged(ACCOUNTS)
    period = (date(2025, 3, 1), date(2025, 3, 2))
    with measured() as metrics:
        backfill.backfill_fact(
            extract.lake, accounts, transactions, ["savings"], *period, NOW
        )
    assert collect_multiset(fact.read()) == before
    assert metrics["shuffled"] < 3.5 * SINGLE_KEY_BUCKET_COUNT


def test_stored_fact_row_is_smaller_than_one_hex_key(extract, measured):
    with measured() as metrics:
        actual = queries.fact_transactions(extract.spark, extract.data_dir).toArrow()
    assert_same_rows(
        actual, run_sql(build_relation_sql("fact_transactions"), extract.data_dir)
    )
    assert metrics["written"] < SINGLE_KEY_BUCKET_COUNT


def test_erasure_shuffles_only_facts_of_erased_customers(bank, extract, fact, measured):
    requests = bank.frame("customer_id string, requested_at timestamp", [("7", NOW)])
    retained_key = F.nullif("dim_customer_id", F.sha2(F.lit("7"), 256))
    expected = collect_multiset(fact.read().withColumn("dim_customer_id", retained_key))
    with measured() as metrics:
        receipts = erase_customers(extract.lake, requests)
    assert collect_multiset(receipts, "facts_unlinked") == expected_multiset(40)
    assert collect_multiset(fact.read()) == expected
    assert metrics["shuffled"] < SINGLE_KEY_BUCKET_COUNT


@pytest.fixture
def small_tasks(spark, extract, monkeypatch):
    """Lower the target task size so the extract is split across several tasks."""
    monkeypatch.setattr(session, "_TASK_BYTES", 32 << 10, raising=False)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    yield
    Extract(spark, f"{extract.data_dir}/nothing")


def test_size_tasks_recomputes_per_input_and_preserves_user_config(spark, setting):
    setting("spark.sql.files.maxPartitionBytes", "7m")
    partition_counts = []
    for input_bytes in (1 << 30, 6 << 30, 0):
        session.size_tasks(spark, input_bytes)
        partition_counts.append(spark.conf.get(session.INITIAL_PARTITIONS_CONF, None))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "7m"
    assert partition_counts == ["256", "1536", None]


def test_monthly_balances_parallelism_scales_with_input_size(
    extract, small_tasks, measured
):
    with measured() as metrics:
        actual = monthly_account_balances(extract.spark, extract.data_dir).toArrow()
    assert_same_rows(
        actual,
        run_sql(build_relation_sql("monthly_account_balances"), extract.data_dir),
    )
    assert metrics["most_rows"] < ROWS / 3


def test_stream_aggregates_only_ids_duplicated_within_a_batch(extract, measured):
    with measured() as metrics:
        actual = stream_int_transactions(extract.spark, extract.data_dir).toArrow()
    assert_same_rows(
        actual, run_sql(build_relation_sql("stream_int_transactions"), extract.data_dir)
    )
    assert metrics["shuffled"] < 1.25 * SINGLE_KEY_BUCKET_COUNT


def test_overdrafts_parallelism_scales_with_input_size(extract, small_tasks, measured):
    with measured() as metrics:
        actual = overdraft_episodes(extract.spark, extract.data_dir).toArrow()
    assert_same_rows(
        actual, run_sql(build_relation_sql("overdraft_episodes"), extract.data_dir)
    )
    assert metrics["most_rows"] < ROWS / 3


def test_recurring_payments_parallelism_scales_with_input_size(
    extract, small_tasks, measured
):
    with measured() as metrics:
        assert not collect_multiset(recurring_payments(extract.spark, extract.data_dir))
    assert 0 < metrics["most_rows"] < ROWS / 3


def test_write_fact_joins_and_clusters_by_date_in_one_shuffle(extract, measured):
    transactions = extract.stored_transactions
    links = materialize(extract.links)
    with measured() as metrics:
        load.write_fact(extract.lake, transactions, links, NOW)
    fact_df = extract.lake.table(FACT_TRANSACTIONS).read()
    assert collect_multiset(fact_df) == collect_multiset(
        star.build_transaction_fact(transactions, links, NOW)
    )
    assert metrics["shuffled"] < 40 * ROWS


@pytest.mark.parametrize(("rows_per_tile", "tasks_per_day"), [(500, 3), (20, 1)])
def test_clustered_lookup_join_spreads_hot_key_and_limits_file_count(
    spark, no_broadcast, monkeypatch, rows_per_tile, tasks_per_day
):
    monkeypatch.setattr(lookup, "_ROWS_PER_TILE", rows_per_tile)
    df = spark.range(6000).selectExpr(
        "id",
        "if(id % 7 < 4, 7, nullif(id % 701, 5)) AS account",
        "nullif(id % 10, 0) AS day",
    )
    lookup_df = spark.range(600).selectExpr("nullif(id, 9) AS account", "-id AS owner")
    joined = lookup.clustered_lookup_join(df, lookup_df, "account", "day")
    joined = materialize(joined.withColumn("task", F.spark_partition_id()))
    columns = ("id", "account", "day", "owner")
    assert collect_multiset(joined, *columns) == collect_multiset(
        df.join(lookup_df, "account", "left"), *columns
    )
    for subset in (joined, joined.filter("account = 7")):
        assert set(
            Counter(day for day, _ in collect_multiset(subset, "day", "task")).values()
        ) == {tasks_per_day}


@pytest.fixture
def wide_star(spark, lake, no_broadcast) -> star.StarSchema:
    """Write a star schema with a distinct account and customer for each transaction."""
    ids_df = spark.range(ROWS, numPartitions=2)
    values = {
        "transaction_id": F.concat(F.lit("T"), "id"),
        "dim_account_id": F.sha2(F.concat(F.lit("A"), "id"), 256),
        "dim_customer_id": F.when(
            F.col("id") > 0, F.sha2(F.concat(F.lit("C"), "id"), 256)
        ),
        "dim_date_id": F.lit("20250301"),
        "dim_transaction_type_id": F.sha2(F.lit("fee"), 256),
        "amount": F.col("id"),
    }
    for spec in catalog.STAR_TABLES:
        is_single_row = spec in (catalog.DIM_DATE, catalog.DIM_TRANSACTION_TYPE)
        columns = {
            name: values.get(name, F.lit(None)).cast(dtype)
            for name, dtype in spec.columns.items()
        }
        lake.table(spec).overwrite(
            (ids_df.limit(1) if is_single_row else ids_df).withColumns(columns)
        )
    return star.StarSchema.read(lake)


def test_valid_star_schema_is_validated_without_shuffling_keys(
    lake, wide_star, measured
):
    with measured() as metrics:
        report = load.validate_star(lake)
    assert collect_multiset(report) == collect_multiset(
        load.build_integrity_report(wide_star), *report.columns
    )
    assert metrics["shuffled"] < 2.25 * SINGLE_KEY_BUCKET_COUNT


def test_detects_dangling_key_despite_fingerprint_collision(
    lake, wide_star, monkeypatch
):
    monkeypatch.setattr(load, "_fingerprint", F.lower)
    orphan_df = wide_star.fact_transactions.limit(1).withColumns(
        {"transaction_id": F.lit("new"), "dim_account_id": F.upper("dim_account_id")}
    )
    lake.table(FACT_TRANSACTIONS).append(materialize(orphan_df))
    with pytest.raises(
        OutputValidationError,
        match="'dim_accounts', 'repeated_keys': 0, 'dangling_keys': 1",
    ):
        load.validate_star(lake)


def test_overdrafts_filter_out_ineligible_accounts_before_shuffle(spark, measured):
    accounts = spark.range(PARTIES).selectExpr(
        "string(id) AS account_id",
        "if(id = 0, 'checking', 'loan') AS account_type",
        "date'2025-03-01' AS opening_date",
        "cast(-1 AS decimal(38,22)) AS balance",
    )
    transactions = spark.range(ROWS).selectExpr(
        f"string(id % {PARTIES}) AS account_id",
        f"date_add(date'2025-03-01', int(id / {PARTIES})) AS transaction_date",
        "cast(1 AS decimal(38,22)) AS amount",
    )
    period = date(2025, 3, 1), date(2025, 4, 30)
    with measured() as metrics:
        episodes = collect_multiset(find_overdrafts(transactions, accounts, *period))
    assert episodes == expected_multiset(("0", *period, 61, -ROWS // PARTIES, True))
    assert metrics["shuffled"] < ROWS


def test_recurring_payments_filter_out_short_series_before_sort(
    spark, no_broadcast, measured
):
    debits = spark.range(ROWS).selectExpr(
        "'1' AS account_id",
        "if(id < 3, 'Rent', sha2(string(id div 2), 256)) AS description",
        "cast(-5 AS decimal(38,22)) AS amount",
        "add_months(date'2025-01-01', int(id % 12)) AS transaction_date",
        "false AS date_defaulted",
    )
    with measured() as metrics:
        actual = collect_multiset(detect_recurring_payments(debits))
    assert actual == expected_multiset(
        ("1", "Rent", -5, 3, 2, date(2025, 1, 1), date(2025, 3, 1))
    )
    assert metrics["shuffled"] < SINGLE_KEY_BUCKET_COUNT / 4
