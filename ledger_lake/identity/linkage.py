"""Probabilistic record linkage, for records that differ in several fields at once."""

import json
import re
import unicodedata
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_lake.functions.pii import SecretKey
from ledger_lake.functions.text import trim_to_null
from ledger_lake.identity import weights
from ledger_lake.identity.rules import comparable, known_birth_date, assign_person_ids
from ledger_lake.operators.dedup import top_n_per_group
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.operators.protect import protect_columns
from ledger_lake.operators.similarity import MAX_EDITS, find_similar_pairs
from ledger_lake.plans import cleanse
from ledger_lake.sources.catalog import CUSTOMERS
from ledger_lake.sources.scratch import Scratch, materialize

_ADDRESS_COLUMNS = ("address", "city", "state", "zip_code")

# Random pairs are sampled from adjacent rows in hash buckets of about this many records.
_SAMPLE_GROUP_SIZE = 100

# Maps lowercase Latin letters with an accent or a stroke to their unaccented equivalents.
_UNACCENTED_LETTERS = {
    letter: described[1].lower()
    for letter in map(chr, range(0xE0, 0x180))
    if (
        described := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter))
    )
}


def link_customers(
    staged_df: DataFrame, key: SecretKey, threshold: float = 0.9
) -> DataFrame:
    """Return each customer id with its ``person_id`` and that person's PII-protected golden record.

    Two ids are linked if the learned match probability reaches the threshold for any pair of their
    records, including former names and addresses. ``match_probability`` is that of an id's best
    match, even if below the threshold, and null if the id has no candidates. The golden record
    holds the latest known value of each field.
    """
    columns = [*cleanse.customer_columns(), "ingestion_timestamp"]
    versions_df = (
        cleanse.filter_with_record_id(staged_df, CUSTOMERS)
        .select(*columns)
        .select("customer_id", _traits().alias("traits"))
        .withColumn("profile", F.unhex(F.md5(F.to_json("traits"))))
    )
    with Scratch(staged_df.sparkSession) as scratch:
        customers_df = scratch.keep(
            cleanse.get_latest_records(staged_df, CUSTOMERS).select(*columns)
        )
        records_df = scratch.keep(versions_df.distinct())
        # Records with identical comparison fields share a profile, which is compared only once.
        distinct_profiles_df = records_df.groupBy("profile", "traits").agg(
            F.min("customer_id").alias("first_holder"),
            (F.count("*") > 1).alias("is_shared"),
        )
        profiles_df, n_profiles = scratch.keep_and_measure(
            distinct_profiles_df, F.count("*")
        )
        pairs_df = scratch.keep(
            _compare_pairs(_candidates(profiles_df, scratch), profiles_df)
        )
        scored_df = pairs_df.withColumn(
            "probability", _fit_match_probability(pairs_df, profiles_df, n_profiles)
        )

        best_matches_df = scratch.keep(_find_best_matches(records_df, scored_df))
        is_match = F.col("probability") >= threshold
        cross_profile_edges_df = scored_df.filter(is_match).select(
            "source.first_holder", "target.first_holder"
        )
        same_profile_edges_df = best_matches_df.filter(is_match).select(
            "customer_id", "first_holder"
        )
        members_df = assign_person_ids(
            customers_df,
            cross_profile_edges_df.union(same_profile_edges_df).toDF(
                "source", "target"
            ),
        )

        best_scores_df = best_matches_df.groupBy("customer_id").agg(
            F.max("probability").alias("match_probability")
        )
        golden_df = protect_columns(
            _build_golden_records(members_df), cleanse.CUSTOMER_POLICY, key
        )
        linked_df = members_df.select("customer_id", "person_id", "cluster_size")
        return materialize(
            lookup_join(
                linked_df.join(best_scores_df, "customer_id", "left"),
                golden_df,
                "person_id",
            )
        )


def _traits() -> Column:
    def normalise_text(column: str) -> Column:
        accented = "".join(_UNACCENTED_LETTERS)
        unaccented = "".join(_UNACCENTED_LETTERS.values())
        return F.translate(comparable(column), accented, unaccented)

    return F.struct(
        normalise_text("first_name").alias("first"),
        normalise_text("last_name").alias("last"),
        known_birth_date().alias("born"),
        normalise_text("address").alias("street"),
        trim_to_null(F.substring("zip_code", 1, 5)).alias("area"),
    )


def _birth_date_blocking_keys(birth_date: Column) -> list[Column]:
    """Return blocking keys that tolerate one differing date part or a swapped day and month."""
    year = F.year(birth_date)
    month = F.month(birth_date)
    day = F.day(birth_date)
    return [
        month * 100 + day,
        year * 100 + day,
        year * 100 + month,
        (year * 100 + F.least(month, day)) * 100 + F.greatest(month, day),
    ]


def _candidates(profiles_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return candidate ``source`` and ``target`` profile pairs, with self-pairs for shared profiles.

    Each blocking rule lists fields that must match exactly and a name that must be within two
    edits. Pairs from large same-name groups are distributed across tasks, and none are dropped.
    """
    first_name, last_name, birth_date, street = (
        F.col("traits")[field] for field in ("first", "last", "born", "street")
    )
    full_name = F.concat(first_name, F.lit(" "), last_name)
    order_invariant_name = F.least(
        full_name, F.concat(last_name, F.lit(" "), first_name)
    )
    zip_code = F.col("traits.area")
    blocking_rules = [
        ([birth_date], full_name),
        ([birth_date], order_invariant_name),
        ([street], full_name),
        ([birth_date, street], first_name),
        *(
            ([birth_key, zip_code], first_name)
            for birth_key in _birth_date_blocking_keys(birth_date)
        ),
        ([birth_date, street], first_name),
        *(
            ([birth_key, first_name], last_name)
            for birth_key in _birth_date_blocking_keys(birth_date)
        ),
        *(
            ([birth_key, last_name], first_name)
            for birth_key in _birth_date_blocking_keys(birth_date)
        ),
    ]
    blocking_keys = []
    for rule_index, (exact_fields, name) in enumerate(blocking_rules):
        all_not_null = reduce(and_, (column.isNotNull() for column in exact_fields))
        block = F.when(all_not_null, F.xxhash64(F.lit(rule_index), *exact_fields))
        blocking_keys.append(F.struct(block.alias("block"), name.alias("name")))
    blocks_df = scratch.keep(
        profiles_df.select("profile", F.inline(F.array(*blocking_keys))).dropna()
    )
    duplicate_names_df = (
        blocks_df.groupBy("block", "name").count().filter(F.col("count") > 1)
    )
    name_pairs_df = find_similar_pairs(blocks_df, "block", "name").drop("distance")
    name_pairs_df = scratch.keep(
        name_pairs_df.union(duplicate_names_df.select("block", "name", "name"))
    )

    left_df = scratch.keep(
        lookup_join(blocks_df, name_pairs_df, ["block", "name"], "inner")
    )
    right_df = blocks_df.toDF("other", "block", "other_name")
    pair_columns = ("profile", "other")
    cross_profile_df = lookup_join(
        left_df, right_df, ["block", "other_name"], "inner"
    ).filter("profile != other")
    shared_profiles_df = profiles_df.filter("is_shared").join(
        blocks_df, "profile", "left_semi"
    )
    return (
        cross_profile_df.select(
            F.least(*pair_columns).alias("source"),
            F.greatest(*pair_columns).alias("target"),
        )
        .distinct()
        .union(shared_profiles_df.select("profile", "profile"))
    )


def _compare_pairs(pairs_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add each pair's agreement ``pattern`` and replace both sides with profile metadata structs."""
    sides = ("source", "target")
    profile_metadata = F.struct("profile", "first_holder", "is_shared")
    for side in sides:
        lookup_df = profiles_df.select("profile", "traits", profile_metadata)
        pairs_df = lookup_join(
            pairs_df, lookup_df.toDF(side, f"{side}_traits", f"{side}_holders"), side
        )
    pattern = _agreement_pattern(F.col("source_traits"), F.col("target_traits"))
    return pairs_df.select(
        *(F.col(f"{side}_holders").alias(side) for side in sides), pattern
    )


def _find_best_matches(records_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return records with the ``probability`` of their best matches to other customers' records.

    A profile's best match may belong only to the customer being matched. Keeping the top two
    covers this case, because the second either belongs to another customer or is shared.
    """
    symmetric_pairs_df = scored_df.union(
        scored_df.select("target", "source", "pattern", "probability")
    )
    sole_customer_id = F.when(~F.col("target.is_shared"), F.col("target.first_holder"))
    matches = symmetric_pairs_df.groupBy(
        "source.profile", "source.first_holder", sole_customer_id.alias("sole")
    )
    matches = matches.agg(F.max("probability").alias("probability"))
    top_matches_df = top_n_per_group(
        matches, ["profile"], [F.desc("probability"), "sole"], 2, "place"
    )
    is_other_customer = ~F.col("sole").eqNullSafe(F.col("customer_id"))
    return lookup_join(
        records_df.drop("traits"), top_matches_df, "profile", "inner", is_other_customer
    )


def _agreement_pattern(left: Column, right: Column) -> Column:
    """Return the agreement level of each field, realigning swapped first and last names."""
    aligned_right = {field: right[field] for field in ("born", "street", "area")}
    is_swapped = (left["first"] == right["last"]) | (left["last"] == right["first"])
    for name_field, swapped_field in (("first", "last"), ("last", "first")):
        aligned_right[name_field] = F.when(is_swapped, right[swapped_field]).otherwise(
            right[name_field]
        )

    def compare_field(field: str, is_near: Column) -> Column:
        return (
            F.when(
                left[field].isNull() | aligned_right[field].isNull(), weights.MISSING
            )
            .when(left[field] == aligned_right[field], weights.EQUAL)
            .when(is_near, weights.NEAR)
            .otherwise(weights.DIFFERENT)
        )

    def is_fuzzy_match(field: str) -> Column:
        return F.levenshtein(left[field], aligned_right[field], MAX_EDITS) >= 0

    birth_keys = zip(
        _birth_date_blocking_keys(left["born"]),
        _birth_date_blocking_keys(aligned_right["born"]),
    )
    return F.array(
        compare_field("first", is_fuzzy_match("first")),
        compare_field("last", is_fuzzy_match("last")),
        compare_field(
            "born",
            F.greatest(*(left_key == right_key for left_key, right_key in birth_keys)),
        ),
        compare_field(
            "street", is_fuzzy_match("street") | (left["area"] == aligned_right["area"])
        ),
    ).alias("pattern")


def _fit_match_probability(
    pairs_df: DataFrame, profiles_df: DataFrame, n_profiles: int
) -> Column:
    """Fit the model and return an expression that maps ``pattern`` to its match probability."""
    profile_hash = F.xxhash64("profile")
    bucket_window = Window.partitionBy(
        F.pmod(profile_hash, F.lit(n_profiles // _SAMPLE_GROUP_SIZE + 1))
    ).orderBy(profile_hash)
    random_pairs_df = profiles_df.withColumn(
        "other", F.lag("traits").over(bucket_window)
    ).select(_agreement_pattern(F.col("traits"), F.col("other")))
    probabilities = weights.match_probabilities(
        _count_patterns(pairs_df),
        _count_patterns(random_pairs_df),
        n_profiles * (n_profiles - 1) / 2,
    )
    lookup_json = json.dumps(
        {",".join(map(str, pattern)): value for pattern, value in probabilities.items()}
    )
    return F.try_element_at(
        F.from_json(F.lit(lookup_json), "map<string,double>"),
        F.concat_ws(",", "pattern"),
    )


def _count_patterns(pairs_df: DataFrame) -> dict[weights.Pattern, int]:
    counts = sorted(pairs_df.groupBy("pattern").count().collect())
    return {tuple(pattern): count for pattern, count in counts}


def _build_golden_records(members_df: DataFrame) -> DataFrame:
    def get_latest_non_null(value: Column, null_check_column: Column) -> Column:
        return F.max_by(
            value,
            F.struct(
                null_check_column.isNotNull(), "ingestion_timestamp", "customer_id"
            ),
        )

    golden_df = members_df.groupBy("person_id").agg(
        get_latest_non_null(F.col("first_name"), comparable("first_name")).alias(
            "first_name"
        ),
        get_latest_non_null(F.col("last_name"), comparable("last_name")).alias(
            "last_name"
        ),
        get_latest_non_null(known_birth_date(), known_birth_date()).alias(
            "date_of_birth"
        ),
        get_latest_non_null(F.struct(*_ADDRESS_COLUMNS), comparable("address")).alias(
            "place"
        ),
    )
    return golden_df.select("*", "place.*").drop("place")
