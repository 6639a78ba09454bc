"""Table maintenance without a full rebuild: merges, repairs, backfills and compaction."""
