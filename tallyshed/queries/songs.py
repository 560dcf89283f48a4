"""Reporting, cleanup and export queries for the stored song table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, monotonically_increasing_id

from tallyshed.jobs import songs as jobs
from tallyshed.operators import reports
from tallyshed.operators.dimensions import join_dimension
from tallyshed.operators.numbering import with_row_ids
from tallyshed.operators.profile import profile_columns
from tallyshed.operators.spellings import find_spelling_variants
from tallyshed.plans import songs as plans
from tallyshed.queries.support import (
    create_store,
    publish,
    publish_report,
    publish_table,
)
from tallyshed.sources.tables import read_table


def songs_shortest(
    spark: SparkSession,
    data_dir: str,
    by: str = "duration_ms",
    limit: int = plans.SHORTEST_LIMIT,
) -> DataFrame:
    """Return the first songs by a column (default: 76 shortest) and write them as a JSON array."""
    songs = read_table(spark, data_dir, "songs")
    return publish_report("first_songs", plans.get_first_n(songs, by, limit))


def songs_earliest_after_2000(
    spark: SparkSession,
    data_dir: str,
    predicate: str = plans.RECENT_PREDICATE,
    by: str = "release_year",
    limit: int = plans.EARLIEST_LIMIT,
) -> DataFrame:
    """Return the first matching songs (default: 81 earliest after 2000) and write them as JSON."""
    songs = read_table(spark, data_dir, "songs")
    return publish_report(
        "first_matching_songs", plans.get_first_n(songs, by, limit, predicate)
    )


def songs_tempo_stats(
    spark: SparkSession, data_dir: str, column: str = "tempo"
) -> DataFrame:
    """Return the sum, min, max and mean of a column (default: tempo) and write them as JSON."""
    songs = read_table(spark, data_dir, "songs")
    return publish_report("song_stats", reports.statistics(songs, column, column))


def songs_genre_frequency(
    spark: SparkSession, data_dir: str, column: str = "genre"
) -> DataFrame:
    """Return song counts by a column (default: the raw genre string) and write them as JSON."""
    songs = read_table(spark, data_dir, "songs")
    return publish_report("category_frequency", plans.category_frequency(songs, column))


def songs_expression_report(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "release_year > 2000 AND NOT is_explicit",
    group: str = "floor(tempo / 20) * 20",
    value: str = "duration_ms / 60000",
) -> DataFrame:
    """Filter, group and aggregate songs by SQL expressions (default: minutes per tempo bucket)."""
    return plans.build_expression_report(
        read_table(spark, data_dir, "songs"), predicate, group, value
    )


def songs_drop_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded songs, writing each first copy and a mapping of duplicates to its ID."""
    songs = read_table(spark, data_dir, "songs")
    return publish(create_store(spark), jobs.drop_reloads, songs).table("clean_song")


def songs_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the song columns, including counts of nulls and load-time default values."""
    return profile_columns(read_table(spark, data_dir, "songs").drop("song_id"))


def song_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split genre strings into tags, write the song-tag bridge table and summarise each tag."""
    songs = read_table(spark, data_dir, "songs")
    publish_table(
        create_store(spark),
        "song_tag",
        plans.explode_tags(songs).select("song_id", "tag"),
    )
    return plans.summarise_tags(songs)


def artist_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an artist dimension and songs with foreign keys to it, then return their join."""
    songs = read_table(spark, data_dir, "songs")
    version = publish(create_store(spark), jobs.normalise_artists, songs)
    song_artist_ids = version.table("artist_song").select("song_id", "artist_id")
    return join_dimension(song_artist_ids, version.table("artist"), "artist_id")


def artist_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map artist spelling variants, which would get separate IDs, to their most common spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "songs"), "artist")


def songs_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all songs to JSON part files, sorted by duration, and read the lines back."""
    version = publish(
        create_store(spark), jobs.export_songs, read_table(spark, data_dir, "songs")
    )
    lines = version.report("song_export").select(
        get_json_object("value", "$.song_id").cast("bigint").alias("song_id"),
        col("value").alias("json_text"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_lines = with_row_ids(
        lines, "line_no", ["file_name", "file_block_start", "read_order"]
    )
    return numbered_lines.select("line_no", "song_id", "json_text")


def filter_expression(
    spark: SparkSession, data_dir: str, predicate: str = plans.RECENT_PREDICATE
) -> DataFrame:
    """Return all songs that match a SQL predicate."""
    return reports.filter_rows(read_table(spark, data_dir, "songs"), predicate)


def frequency_non_null(
    spark: SparkSession, data_dir: str, column: str = "artist"
) -> DataFrame:
    """Count songs by a column (default: artist). The null group is listed with a count of 0."""
    return plans.category_frequency(read_table(spark, data_dir, "songs"), column)


def top_k_asc(
    spark: SparkSession,
    data_dir: str,
    by: str = "loudness",
    limit: int = plans.SHORTEST_LIMIT,
) -> DataFrame:
    """Return the first songs by a column, ascending with nulls first (default: the quietest)."""
    return plans.get_first_n(read_table(spark, data_dir, "songs"), by, limit)


def filtered_top_k_asc(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "tempo > 0 AND instrumentalness > 0.5",
    by: str = "tempo",
    limit: int = plans.EARLIEST_LIMIT,
) -> DataFrame:
    """Return the first matching songs by a column, ascending (default: slowest instrumentals)."""
    return plans.get_first_n(read_table(spark, data_dir, "songs"), by, limit, predicate)
