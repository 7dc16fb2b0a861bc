"""Find roll calls with identical or near-identical voting patterns.

Roll calls are compared by Hamming distance: the number of members whose stance differs. A stance is
yes, no or neither, which includes not being listed.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, count
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    floor,
    from_json,
    inline,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from floortally.functions.votes import SIDES
from floortally.operators.components import with_component
from floortally.operators.groups import with_group_totals
from floortally.operators.lookups import broadcast_if_small
from floortally.workspace import checkpoint, staged

SEATS_PER_WORD = 31
# Seats are split into max_distance + MATCHING_GROUPS groups, so near-duplicates match on at least this many.
MATCHING_GROUPS = 3
# A bucket with more unmatched patterns than this is split again.
MAX_UNMATCHED_PATTERNS = 16

# Number of seat permutations, applied cyclically to the words of a pattern.
_SEAT_PERMUTATIONS = 16


def find_identical_roll_calls(votes: DataFrame) -> DataFrame:
    """Return roll calls that have the same yes and no voters as another, with their group ID and size."""
    member_ids_by_side = {
        side: collect_list(when(col("stance") == side, col("member_id")))
        for side in SIDES
    }
    pattern = concat_ws(
        "|", *(array_join(sort_array(ids), ",") for ids in member_ids_by_side.values())
    )
    roll_calls = checkpoint(
        votes.filter(col("stance").isin(*SIDES))
        .groupBy("roll_call_id")
        .agg(
            sha2(pattern, 256).alias("pattern"),
            *(
                size(ids).cast("bigint").alias(f"{side}_count")
                for side, ids in member_ids_by_side.items()
            ),
        )
    )
    group_aggs = {"group_id": F.min("roll_call_id"), "group_size": F.count("*")}
    return (
        with_group_totals(roll_calls, ["pattern"], "roll_call_id", **group_aggs)
        .filter(col("group_size") > 1)
        .select("roll_call_id", "group_id", "group_size", "yes_count", "no_count")
    )


def encode_stance_patterns(house_votes: DataFrame, scope: str) -> DataFrame:
    """Encode each roll call with a yes or no vote as a two-bit-per-seat ``pattern``, comparable within one ``scope``."""
    yes_no_votes = house_votes.filter(col("stance").isin(*SIDES))
    seat_index = row_number().over(Window.partitionBy(scope).orderBy("member_id")) - 1
    seats = (
        yes_no_votes.select(scope, "member_id")
        .distinct()
        .withColumns(
            {"seat": seat_index, "seats": F.count("*").over(Window.partitionBy(scope))}
        )
        .select(
            scope,
            "member_id",
            floor(col("seat") / SEATS_PER_WORD).alias("word_no"),
            floor((col("seats") - 1) / SEATS_PER_WORD).alias("last_word_no"),
            F.pow(lit(4), col("seat") % SEATS_PER_WORD).cast("long").alias("yes_bit"),
        )
    )
    roll_call_keys = ("roll_call_id", scope, "vote_number")
    stance_bit = when(col("stance") == "yes", col("yes_bit")).otherwise(
        2 * col("yes_bit")
    )
    words = transform(
        sequence(lit(0), "last_word_no"), lambda i: coalesce(col("words")[i], lit(0))
    )
    return (
        yes_no_votes.join(
            broadcast_if_small(staged(seats)), [scope, "member_id"], "left"
        )
        .groupBy(*roll_call_keys, "last_word_no", "word_no")
        .agg(bit_or(stance_bit).alias("word"))
        .groupBy(*roll_call_keys, "last_word_no")
        .agg(map_from_entries(collect_list(struct("word_no", "word"))).alias("words"))
        .select(*roll_call_keys, words.alias("pattern"))
    )


def distance(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance between two patterns: the number of seats at which they differ."""

    def count_differing_seats(left_word: Column, right_word: Column) -> Column:
        diff_bits = left_word.bitwiseXOR(right_word)
        return bit_count(
            diff_bits.bitwiseOR(shiftright(diff_bits, 1)).bitwiseAND(
                _yes_bitmask(range(SEATS_PER_WORD))
            )
        )

    return aggregate(
        zip_with(left_col, right_col, count_differing_seats),
        lit(0),
        lambda acc, seats: acc + seats,
    )


def build_vote_series(
    house_votes: DataFrame, max_distance: int = 4, max_number_gap: int = 10
) -> DataFrame:
    """Cluster each year's roll calls that are close in number and pattern; ``series_id`` is the first roll call's ID."""
    roll_calls = checkpoint(encode_stance_patterns(house_votes, "vote_year"))
    next_vote_numbers = sequence(
        col("vote_number") + 1, col("vote_number") + max_number_gap
    )
    earlier_roll_calls = roll_calls.select(
        "vote_year",
        explode(next_vote_numbers).alias("vote_number"),
        col("roll_call_id").alias("a"),
        col("pattern").alias("other"),
    )
    edges = (
        roll_calls.join(earlier_roll_calls, ["vote_year", "vote_number"])
        .filter(distance("pattern", "other") <= max_distance)
        .select("a", col("roll_call_id").alias("b"))
    )
    components = with_component(
        roll_calls.select("roll_call_id", "vote_number"), "roll_call_id", edges
    )
    series_aggs = {
        "series_id": min_by("roll_call_id", "vote_number"),
        "series_size": F.count("*"),
    }
    return with_group_totals(
        components, ["component"], "roll_call_id", **series_aggs
    ).select("roll_call_id", *series_aggs)


def similar_roll_calls(
    house_votes: DataFrame,
    max_distance: int = 4,
    max_searching: int = MAX_UNMATCHED_PATTERNS,
) -> DataFrame:
    """Return one match within ``max_distance`` in the same congress for every roll call that has one.

    Identical patterns are matched to each other and deduplicated first, so a large group of exact
    duplicates contributes only one row to the near-duplicate search.
    """
    roll_calls = checkpoint(encode_stance_patterns(house_votes, "congress"))
    id_col = col("roll_call_id")
    grouped = checkpoint(
        with_group_totals(
            roll_calls,
            ["congress", "pattern"],
            "roll_call_id",
            id=F.min(id_col),
            last_id=F.max(id_col),
        )
    )
    is_first = id_col == col("id")
    exact_matches = grouped.filter(col("id") != col("last_id")).select(
        id_col,
        when(is_first, col("last_id")).otherwise(col("id")).alias("twin_id"),
        lit(0).alias("distance"),
    )
    patterns = grouped.filter(is_first).select(
        "id",
        "pattern",
        (col("id") == col("last_id")).alias("is_searching"),
        xxhash64("congress").alias("bucket"),
    )
    return reduce(
        DataFrame.union,
        _find_near_duplicates(patterns, max_distance, max_searching),
        exact_matches,
    )


def _find_near_duplicates(
    entries: DataFrame, max_distance: int, max_searching: int
) -> Iterator[DataFrame]:
    """Yield a match for each unmatched (``is_searching``) pattern that has one, with no false negatives.

    Each pattern is first compared with the pivots of its buckets, which resolves dense clusters. Buckets
    with few unmatched patterns left are searched exhaustively. The rest are split again, so no entry is
    ever compared with more than its pivot and ``max_searching`` others.
    """
    for level in count():
        entries = checkpoint(_split_buckets(entries, max_distance, level))
        pivot_matches = checkpoint(
            _nearest(
                entries.filter("is_searching").select("id", "pattern", "pivot.*"),
                max_distance,
            )
        )
        entries = with_group_totals(
            _mark_matched(entries, pivot_matches),
            ["bucket"],
            "id",
            searching=count_if("is_searching"),
        )
        entries = checkpoint(entries.filter(col("searching") > 0))
        within_limit, over_limit = (
            entries.filter((col("searching") > max_searching) == is_over)
            for is_over in (False, True)
        )

        unmatched_patterns = collect_list(
            when(col("is_searching"), struct("id", "pattern"))
        )
        candidates = with_group_totals(
            within_limit, ["bucket"], "id", searchers=unmatched_patterns
        )
        exhaustive_matches = checkpoint(
            _nearest(
                candidates.select(*_candidate_columns(), inline("searchers")),
                max_distance,
            )
        )
        yield pivot_matches.union(exhaustive_matches)
        if over_limit.isEmpty():
            return
        entries = _mark_matched(over_limit, exhaustive_matches)


def _mark_matched(entries: DataFrame, matches: DataFrame) -> DataFrame:
    is_unmatched = (col("is_searching") & col("twin_id").isNull()).alias("is_searching")
    return entries.join(matches, "id", "left").select(
        "id", "pattern", is_unmatched, "bucket"
    )


def _split_buckets(entries: DataFrame, max_distance: int, level: int) -> DataFrame:
    """Hash entries into sub-buckets, add each sub-bucket's ``pivot``, and drop singleton sub-buckets.

    Near-duplicates differ in at most ``max_distance`` seat groups, so they match exactly on at least
    ``MATCHING_GROUPS`` others. Each entry is hashed once per combination of that many groups, using its
    stances in those groups. Each level uses new seat permutations, so the seats on which a bucket's
    patterns differ are spread across the groups.
    """
    num_groups = max_distance + MATCHING_GROUPS
    rng = Random(level)
    permutations = [
        rng.sample(range(word, word + SEATS_PER_WORD), SEATS_PER_WORD)
        for word in range(_SEAT_PERMUTATIONS)
    ]
    masks = [
        [
            3
            * _yes_bitmask(
                seat
                for seat, slot in enumerate(perm)
                if slot % num_groups in selected_groups
            )
            for perm in permutations
        ]
        for selected_groups in combinations(range(num_groups), MATCHING_GROUPS)
    ]
    mask = from_json(lit(json.dumps(masks)), "array<array<long>>")[col("choice")]
    masked_pattern = transform(
        "pattern", lambda word, i: word.bitwiseAND(mask[i % _SEAT_PERMUTATIONS])
    )
    entries = entries.withColumn(
        "choice", explode(sequence(lit(0), lit(len(masks) - 1)))
    ).select(
        "id",
        "pattern",
        "is_searching",
        xxhash64("bucket", "choice", masked_pattern).alias("bucket"),
    )
    pivot = min_by(struct(*_candidate_columns()), xxhash64("id", "bucket"))
    return with_group_totals(
        entries, ["bucket"], "id", size=F.count("*"), pivot=pivot
    ).filter(col("size") > 1)


def _candidate_columns() -> list[Column]:
    return [col("id").alias("twin_id"), col("pattern").alias("other")]


def _nearest(candidates: DataFrame, max_distance: int) -> DataFrame:
    return (
        candidates.filter(col("id") != col("twin_id"))
        .withColumn("distance", distance("pattern", "other"))
        .filter(col("distance") <= max_distance)
        .groupBy("id")
        .agg(F.min(struct("distance", "twin_id")).alias("nearest"))
        .select("id", "nearest.twin_id", "nearest.distance")
    )


def _yes_bitmask(seats: Iterable[int]) -> int:
    return sum(4**seat for seat in seats)
