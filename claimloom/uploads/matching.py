"""Entity resolution: fuzzy matching of contact records that belong to the same member.

Two records match if their name and some contact fields agree, with a typo in at most one, and the match score is
high enough. Values match fuzzily if they are equal after deleting at most one letter from each (symmetric delete).
This covers a deleted, inserted, substituted or transposed letter, but not a different house number. Relatives who
share an address and unrelated people who share a name are therefore not merged. A record with no name, or whose only
contact field is a phone, is assigned to a member only if no other member also shares two of its values.

There is no pairwise comparison. Each record is linked to the first record with each of its signatures, and members
are the connected components, so the cost stays linear even if a third of the records are near-duplicates.
"""

import unicodedata
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.graphs import connected_components
from claimloom.operators.grouping import repartition_by_key
from claimloom.operators.joins import join_skewed, split_hot_keys
from claimloom.plans.lineage import materialize
from claimloom.plans.sizing import estimate_task_count

# Each rule is (column that may contain a typo, columns that must match exactly).
MATCH_RULES = (
    ("name", ("email",)),
    ("name", ("address",)),
    ("name", ("address", "phone")),
    ("email", ("name",)),
    ("address", ("name",)),
    ("address", ("name", "phone")),
)
# Score for an exact match on each column; address and phone are weaker evidence because households share them.
# Each matching character of a fuzzy-matched value adds one point.
MATCH_WEIGHTS = {"email": 8, "name": 4, "address": 4, "phone": 2}
MIN_FUZZY_MATCH_SCORE = 9

_CONTACT_COLUMNS = ("email", "phone", "address")
# Approximate number of signatures per person, used only to estimate the task count.
_SIGNATURES_PER_PERSON = 20
_LATIN_LETTERS = {
    chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in range(0xC0, 0x250)
}


def match_members(contacts_df: DataFrame) -> DataFrame:
    """Add `member_id`, `member_name` (the most frequent name) and `member_records` to each contact record.

    A record is identified by `file_path` and `line_no`, and a member's id is that of its first record.
    """
    normalized = F.struct(
        _normalize_name(F.col("name")).alias("name"),
        F.when(F.col("email").contains("@"), F.lower(F.trim("email"))).alias("email"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"),
        _normalize_alphanumeric(F.col("address")).alias("address"),
    )
    records = contacts_df.withColumn("person", normalized).withColumn(
        "person_id", F.md5(F.to_json("person"))
    )
    records = materialize(records, "contacts")
    contactable_df = records.select("person_id", "person.*").dropna(
        how="all", subset=_CONTACT_COLUMNS
    )
    people_df = materialize(contactable_df.distinct(), "people")

    has_match_fields = (
        F.col("name").isNotNull() & F.coalesce("email", "address").isNotNull()
    )
    clustered_df = materialize(
        _cluster_named_people(people_df.filter(has_match_fields)), "members"
    )
    members_df = clustered_df.select("person_id", "member").unionByName(
        _match_to_existing_members(people_df.filter(~has_match_fields), clustered_df)
    )

    name_and_phone_id = F.when(
        F.concat("person.name", "person.phone").isNotNull(), F.col("person_id")
    )
    member = F.coalesce(
        "member", name_and_phone_id, F.concat_ws(":", "file_path", "line_no")
    )
    records = join_skewed(records, members_df, ["person_id"], "left")
    records = materialize(
        records.withColumn("member", member).drop("person"), "matched"
    )
    matched_df = join_skewed(records, _summarize_members(records), ["member"])
    return matched_df.select(
        *contacts_df.columns, "member_id", "member_name", "member_records"
    )


def _cluster_named_people(people_df: DataFrame) -> DataFrame:
    regular_keys_df, hot_keys_df = split_hot_keys(
        _build_match_keys(people_df), ["equal"]
    )
    edges_df = _link_within_partitions(
        repartition_by_key(
            regular_keys_df,
            "equal",
            estimate_task_count(people_df, fan_out=_SIGNATURES_PER_PERSON),
        )
    )
    if hot_keys_df is not None:
        edges_df = edges_df.unionByName(
            _link_across_partitions(materialize(hot_keys_df, "offers"))
        )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "person_id"
    )
    clustered_df = people_df.join(components_df, "person_id", "left")
    return clustered_df.select(
        "person_id",
        "name",
        *_CONTACT_COLUMNS,
        F.coalesce("component", "person_id").alias("member"),
    )


def _build_match_keys(people_df: DataFrame) -> DataFrame:
    """Return the blocking key `equal`, its score `evidence` and the fuzzy `value` per person `a` and usable rule."""
    match_keys = [
        F.struct(
            F.concat(
                F.lit(f"{rule_index} "),
                *(F.concat(column, F.lit(" ")) for column in exact_columns),
            ).alias("equal"),
            F.col(fuzzy_column).alias("value"),
            F.lit(sum(map(MATCH_WEIGHTS.get, exact_columns))).alias("evidence"),
        )
        for rule_index, (fuzzy_column, exact_columns) in enumerate(MATCH_RULES)
    ]
    return people_df.select(
        F.col("person_id").alias("a"), F.inline(F.array(*match_keys))
    ).dropna()


def _link_within_partitions(match_keys_df: DataFrame) -> DataFrame:
    """Link `a` to the lowest person id `b` per signature. Partitioning by `equal` avoids shuffling the signatures."""
    block_window = Window.partitionBy("equal")
    blocks_df = match_keys_df.withColumns(
        {
            "holders": F.count("*").over(block_window),
            "values_vary": F.min("value").over(block_window)
            != F.max("value").over(block_window),
        }
    )
    min_person_id = F.min("a").over(Window.partitionBy("equal", "spelling"))
    return _generate_signatures(blocks_df.filter(F.col("holders") > 1)).select(
        "a", min_person_id.alias("b")
    )


def _link_across_partitions(match_keys_df: DataFrame) -> DataFrame:
    """Build the same edges as `_link_within_partitions` for materialized hot keys too large for a single task."""
    blocks_df = match_keys_df.groupBy("equal").agg(
        (F.min("value") != F.max("value")).alias("values_vary")
    )
    signatures_df = materialize(
        _generate_signatures(
            join_skewed(match_keys_df, blocks_df, ["equal"], spread_by="a")
        ),
        "signatures",
    )
    min_ids_df = signatures_df.groupBy("equal", "spelling").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    edges_df = join_skewed(
        signatures_df,
        min_ids_df.filter(F.col("holders") > 1),
        ["equal", "spelling"],
        spread_by="a",
    )
    return edges_df.select("a", "b")


def _generate_signatures(match_keys_df: DataFrame) -> DataFrame:
    """Generate (`equal`, `spelling`) signatures for person `a`: each value and its allowed single-letter deletions."""
    value, delete_pos = F.col("value"), F.col("gap")
    allow_fuzzy = F.col("values_vary") & (
        F.col("evidence") + F.length(value) - 1 >= MIN_FUZZY_MATCH_SCORE
    )
    variant = F.when(delete_pos == 0, value).otherwise(
        F.overlay(value, F.lit(""), delete_pos, 1)
    )
    return (
        match_keys_df.withColumn(
            "gap",
            F.explode(
                F.sequence(F.lit(0), F.when(allow_fuzzy, F.length(value)).otherwise(0))
            ),
        )
        .filter(
            (delete_pos == 0) | ~F.substring(value, delete_pos, 1).between("0", "9")
        )
        .select("equal", variant.alias("spelling"), "a")
    )


def _match_to_existing_members(
    incomplete_df: DataFrame, clustered_df: DataFrame
) -> DataFrame:
    """Return the `member` for each incomplete record whose value pairs match exactly one member."""
    column_pairs = combinations(("name", *_CONTACT_COLUMNS), 2)
    pair_keys = F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{a} {b} "), a, F.lit(" "), b) for a, b in column_pairs)
        )
    )
    member_pairs_df = (
        clustered_df.select(F.explode(pair_keys).alias("pair"), "member")
        .groupBy("pair")
        .agg(F.min("member").alias("member"), F.max("member").alias("other"))
    )
    person_pairs_df = incomplete_df.select(
        "person_id", F.explode(pair_keys).alias("pair")
    )
    return (
        join_skewed(person_pairs_df, member_pairs_df, ["pair"], spread_by="person_id")
        .groupBy("person_id")
        .agg(F.min("member").alias("member"), F.max("other").alias("other"))
        .filter(F.col("member") == F.col("other"))
        .drop("other")
    )


def _summarize_members(records: DataFrame) -> DataFrame:
    name_counts_df = records.groupBy("member", F.trim("name").alias("name")).agg(
        F.count("*").alias("records"),
        F.min(F.struct("file_path", "line_no")).alias("first"),
    )
    name_sort_key = F.struct(F.col("name").isNull(), -F.col("records"), "first")
    return (
        name_counts_df.groupBy("member")
        .agg(
            F.min("first").alias("first"),
            F.min_by("name", name_sort_key).alias("member_name"),
            F.sum("records").alias("member_records"),
        )
        .withColumn("member_id", F.concat_ws(":", "first.file_path", "first.line_no"))
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name, putting the given name first and removing any quoted nickname."""
    reordered = F.regexp_replace(name, r"\A([^,]*),([^,]*)\z", "$2 $1")
    return _normalize_alphanumeric(F.regexp_replace(reordered, r'(?<=\S) +"[^"]*"', ""))


def _normalize_alphanumeric(text: Column) -> Column:
    """Lowercase text and strip accents, spaces and punctuation. Return null if the result is empty."""
    normalized = F.lower(
        F.translate(text, "".join(_LATIN_LETTERS), "".join(_LATIN_LETTERS.values()))
    )
    return F.nullif(F.regexp_replace(normalized, r"[^\p{L}\p{N}]", ""), F.lit(""))
