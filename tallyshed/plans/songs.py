"""Reports and data cleaning for the song table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    split,
    substring_index,
    trim,
    when,
)

from tallyshed.operators.reports import (
    Expression,
    frequency,
    filter_rows,
    statistics,
    top_k,
)
from tallyshed.operators.skew import lookup_join
from tallyshed.sources.feeds import SONGS

# Default limits and predicate for the standard reports.
SHORTEST_LIMIT = 76
EARLIEST_LIMIT = 81
RECENT_PREDICATE = "release_year > 2000"

# Placeholder that suppliers use for a missing genre.
UNTAGGED = "(untagged)"


def get_first_n(
    songs: DataFrame, by: Expression, limit: int, where: Expression | None = None
) -> DataFrame:
    """Return the first `limit` songs sorted on `by`, nulls first, breaking ties by load order."""
    return top_k(songs, by, limit, ties=["song_id"], where=where)


def category_frequency(songs: DataFrame, category: Expression) -> DataFrame:
    """Count songs per category value; null is reported with a count of 0."""
    return frequency(songs, category, "category", count_nulls=False)


def build_expression_report(
    songs: DataFrame,
    predicate: Expression | None,
    group_expr: Expression,
    value_expr: Expression,
) -> DataFrame:
    """Compute statistics of `value_expr` per `group_expr` over the songs matching `predicate`."""
    stats = statistics(
        filter_rows(songs, predicate), value_expr, by={"group_value": group_expr}
    )
    return stats.select("group_value", "row_count", *stats.columns[1:-1])


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate songs on all columns except the id, keeping the lowest id and a `copies` count."""
    groups = songs.groupBy(*SONGS.columns)
    deduplicated = groups.agg(
        F.min("song_id").alias("song_id"), count("*").alias("copies")
    )
    return deduplicated.select("song_id", *SONGS.columns, "copies")


def find_dropped_duplicates(songs: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each `song_id` dropped by `deduplicate_songs` to the `kept_id` of the retained row."""
    duplicate_groups = deduplicated.filter(col("copies") > 1).withColumnRenamed(
        "song_id", "kept_id"
    )
    duplicates = lookup_join(
        songs, duplicate_groups, SONGS.columns, null_safe=True, spread_by="song_id"
    )
    return duplicates.filter(col("song_id") != col("kept_id")).select(
        "song_id", "kept_id"
    )


def extract_primary_tag(genre: Column) -> Column:
    """Return the first tag of a comma-separated genre string, or null if empty or `UNTAGGED`."""
    tag = trim(substring_index(genre, ",", 1))
    return when(~tag.isin("", UNTAGGED), tag)


def explode_tags(songs: DataFrame) -> DataFrame:
    """Return one row per song and distinct genre `tag`; `sole` flags songs with only one tag."""
    raw_tags = split(trim("genre"), " *, *")
    with_tags = songs.withColumn("tags", array_except(raw_tags, lit(["", UNTAGGED])))
    has_single_tag = (size("tags") == 1).alias("sole")
    return with_tags.select(
        *songs.columns, has_single_tag, explode("tags").alias("tag")
    )


def summarise_tags(songs: DataFrame) -> DataFrame:
    """Compute song count, single-tag song count, distinct artist count and mean tempo per tag."""
    return (
        explode_tags(songs)
        .groupBy("tag")
        .agg(
            count("*").alias("song_count"),
            count_if("sole").alias("sole_count"),
            count_distinct("artist").alias("artist_count"),
            avg("tempo").alias("avg_tempo"),
        )
    )
