"""Fuzzy name matching by edit distance, implemented as an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    struct,
    xxhash64,
)

from tillhouse.operators.ranking import keep_first


def fuzzy_match_names(
    names: DataFrame, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest dictionary ``entry`` and its Levenshtein ``distance`` for each ``name``, ignoring case.

    Ties go to the entry that sorts first; names with no entry within ``max_distance`` are dropped.

    If an entry is split into ``max_distance + 1`` segments, ``max_distance`` edits leave at least one intact and
    shift it by at most the number of edits (Li, Deng, Wang and Feng, "Pass-Join", 2011). Joining on segments
    therefore finds every match while computing the distance for only a few candidate pairs.
    """
    num_segments = max_distance + 1
    entry_signatures = (
        dictionary.select("entry", lower("entry").alias("entry_text"))
        .withColumn("segment", explode(lit(list(range(num_segments)))))
        .select(
            "entry",
            "entry_text",
            _hash_segment("entry_text", length("entry_text"), lit(0), num_segments),
        )
    )
    # Edits before an intact segment account for its shift, and edits after it for the remaining length difference.
    probes = [
        struct(
            lit(segment).alias("segment"),
            lit(length_diff).alias("growth"),
            lit(shift).alias("shift"),
        )
        for segment in range(num_segments)
        for length_diff in range(-max_distance, max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    entry_length = length("name_text") - col("growth")
    name_signatures = names.select(
        "name", lower("name").alias("name_text"), inline(array(*probes))
    ).select(
        "name",
        "name_text",
        _hash_segment("name_text", entry_length, col("shift"), num_segments),
    )
    matches = (
        name_signatures.join(entry_signatures, "signature")
        .select(
            "name",
            "entry",
            levenshtein("name_text", "entry_text", max_distance).alias("distance"),
        )
        .where(col("distance") >= 0)
    )
    return keep_first(matches, ["name"], ["distance", "entry"])


def _hash_segment(
    text_col: str, entry_length: Column, shift: Column, num_segments: int
) -> Column:
    """Hash the substring at the segment's position in an entry of ``entry_length``, offset by ``shift``."""
    segment = col("segment")
    start = floor(entry_length * segment / num_segments).cast("int")
    end = floor(entry_length * (segment + 1) / num_segments).cast("int")
    substring = col(text_col).substr(start + shift + 1, end - start)
    return xxhash64(entry_length, segment, substring).alias("signature")
