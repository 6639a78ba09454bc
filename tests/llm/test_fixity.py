"""Tests for the fixity audit, using small WARC files with synthetic pages and corruption."""

import gzip
import random
from itertools import accumulate, pairwise

import pytest

from ledger_lake.llm.fixity import ROOT_LEVEL, MerkleTrees, audit_replica
from ledger_lake.llm.warc import read_archives, split_records
from tests.llm.corpus import with_conflicting_columns


def record(record_id: int, body: bytes | None = None) -> bytes:
    body = random.Random(record_id).randbytes(9000) if body is None else body
    header = f"WARC/1.1\r\nWARC-Target-URI: {uri(record_id)}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def uri(record_id: int) -> str:
    return f"https://example.org/{record_id:03}"


def flipped(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def trees(spark, output_dir, archives) -> MerkleTrees:
    archives_df = spark.createDataFrame(
        archives, "archive string, content binary"
    ).coalesce(2)
    return MerkleTrees.build(with_conflicting_columns(archives_df), str(output_dir))


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_split_records_uses_content_length_and_recovers_from_corruption(store):
    stored_records = [
        store(raw)
        for raw in (record(0, b""), record(1, record(9)), record(2), record(3))
    ]
    bounds = list(pairwise(accumulate(map(len, stored_records), initial=0)))
    content = b"".join(stored_records)
    assert list(split_records(content)) == [
        (*span, uri(n)) for n, span in enumerate(bounds)
    ]
    assert list(split_records(flipped(content, bounds[2][0]))) == [
        (*span, None if n == 2 else uri(n)) for n, span in enumerate(bounds)
    ]
    assert list(split_records(content[:-5]))[-1] == (
        bounds[3][0],
        len(content) - 5,
        None,
    )


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_split_records_recovers_middle_record_when_both_ends_are_corrupt(store):
    stored_records = [
        store(raw) for raw in (record(0), record(1, gzip.compress(b"page")), record(2))
    ]
    first_end, second_end, total_size = accumulate(map(len, stored_records))
    content = flipped(b"".join(stored_records), 0)[:-1]
    assert list(split_records(content)) == [
        (0, first_end, None),
        (first_end, second_end, uri(1)),
        (second_end, total_size - 1, None),
    ]


def test_audit_locates_corruption_at_record_level(spark, tmp_path, no_broadcast):
    records = [record(n) for n in range(300)]
    record_size = len(records[0])
    large_warc = b"".join(records)
    small_warc = b"".join(records[:3])
    gzipped_warc = b"".join(map(gzip.compress, records[:20]))
    file_versions = {
        "2025/sound.warc.gz": (gzipped_warc, gzipped_warc),
        "flipped.warc": (
            large_warc,
            flipped(flipped(large_warc, 7 * record_size + 500), 280 * record_size),
        ),
        "short.warc": (small_warc, small_warc[: record_size + 100]),
        "grown.warc": (
            small_warc,
            small_warc[: 2 * record_size] + b"stray" + records[2],
        ),
        "swapped.warc": (small_warc, records[1] + records[0] + records[2]),
        "lost.warc": (records[0], None),
        "new.warc": (None, records[1]),
        "notes.txt": (b"one", b"other"),
    }
    replicas = []
    for i, replica_dir in enumerate(
        [tmp_path / "first [a]", tmp_path / "deeper" / "second"]
    ):
        (replica_dir / "2025").mkdir(parents=True)
        for name, contents in file_versions.items():
            if contents[i] is not None:
                (replica_dir / name).write_bytes(contents[i])
        archives_df = read_archives(spark, str(replica_dir))
        replicas.append(MerkleTrees.build(archives_df, str(tmp_path / f"trees{i}")))

    assert sorted(map(tuple, audit_replica(*replicas).collect())) == [
        ("2025/sound.warc.gz", 0, len(gzipped_warc), None, "intact"),
        ("flipped.warc", 7 * record_size, record_size, uri(7), "altered"),
        ("flipped.warc", 280 * record_size, record_size, uri(280), "altered"),
        ("grown.warc", 2 * record_size, 5, None, "unexpected"),
        ("grown.warc", 2 * record_size, record_size, uri(2), "moved"),
        ("lost.warc", 0, record_size, uri(0), "missing"),
        ("new.warc", 0, record_size, uri(1), "unexpected"),
        ("short.warc", record_size, record_size, uri(1), "altered"),
        ("short.warc", 2 * record_size, record_size, uri(2), "missing"),
        ("swapped.warc", 0, record_size, uri(0), "moved"),
        ("swapped.warc", record_size, record_size, uri(1), "moved"),
    ]


def test_audit_handles_edge_case_rows_and_empty_inputs(spark, tmp_path):
    content, size = record(1), len(record(1))
    trusted_trees = trees(
        spark, tmp_path / "a", [("twice", content), ("empty", b""), ("two", content)]
    )
    replica_rows = [("twice", content)] * 2 + [
        ("empty", None),
        (None, content),
        ("two", content),
        ("two", b"?"),
    ]
    assert sorted(
        map(
            tuple,
            audit_replica(
                trusted_trees, trees(spark, tmp_path / "b", replica_rows)
            ).collect(),
        )
    ) == [
        ("empty", 0, 0, None, "intact"),
        ("twice", 0, size, None, "intact"),
        ("two", 0, 1, None, "unexpected"),
    ]
    assert trusted_trees.level(ROOT_LEVEL).count() == 3
    empty_trees = trees(spark, tmp_path / "c", [])
    assert audit_replica(empty_trees, empty_trees).collect() == []
