"""Ingestion, cleanup and reporting jobs for the song table."""

from pyspark.sql import DataFrame

from tallyshed.jobs.ledger import (
    build_ledger_rows,
    load_with_next_ids,
    get_next_id,
    find_unprocessed_files,
)
from tallyshed.jobs.reporting import write_reports
from tallyshed.operators.dimensions import join_dimension, build_dimension
from tallyshed.operators.numbering import with_row_ids
from tallyshed.operators.reports import Expression, statistics
from tallyshed.plans import songs as plans
from tallyshed.sinks.json_shapes import json_lines
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import SONGS
from tallyshed.sources.loading import load


def adopt(draft: Draft, songs: DataFrame) -> None:
    """Bootstrap the `song` table from songs that already have IDs."""
    draft.write(replace={"song": songs})
    get_next_id(draft, "song", "song_id")


def replace_songs(draft: Draft, delivery: DataFrame) -> None:
    """Overwrite `song` with the delivered songs, assigning IDs from 1 in load order."""
    loaded = load(delivery, SONGS, "song_id")
    draft.facts.pop("next_song_id", None)
    draft.write(replace={"song": loaded.accepted, "song_quarantine": loaded.rejected})


def append_songs(draft: Draft, delivery: DataFrame) -> int:
    """Append songs from files not yet in `song_file`, and return the batch's starting ID.

    The ID high-water mark is stored in `draft.facts`, so IDs of deleted songs are never reused.
    """
    first_id = get_next_id(draft, "song", "song_id")
    new_files = find_unprocessed_files(draft, "song_file", delivery)
    loaded = load_with_next_ids(draft, "song", new_files, SONGS, "song_id")
    draft.write(
        append={
            "song": loaded.accepted,
            "song_file": build_ledger_rows(new_files, loaded.rejected),
            "song_quarantine": loaded.rejected,
        }
    )
    return first_id


def drop_reloads(draft: Draft, songs: DataFrame) -> None:
    """Deduplicate songs, writing first occurrences to `clean_song` and the rest to `dropped_song`."""
    draft.write(replace={"clean_song": plans.deduplicate_songs(songs)})
    draft.write(
        replace={
            "dropped_song": plans.find_dropped_duplicates(
                songs, draft.table("clean_song")
            )
        }
    )


def normalise_artists(draft: Draft, songs: DataFrame) -> None:
    """Write the `artist` dimension, and `artist_song` with artist names replaced by surrogate keys."""
    artists = build_dimension(songs, "artist_id", "artist")
    columns = ["artist_id" if name == "artist" else name for name in songs.columns]
    artist_songs = join_dimension(songs, artists, "artist").select(*columns)
    draft.write(replace={"artist": artists, "artist_song": artist_songs})


def export_songs(draft: Draft, songs: DataFrame) -> None:
    """Write `song_export` as JSON Lines, globally sorted by duration when read in filename order."""
    draft.write(
        reports={"song_export": json_lines(songs.orderBy("duration_ms", "song_id"))}
    )


def run(
    draft: Draft,
    delivery: DataFrame,
    sort_by: Expression = "duration_ms",
    limit: int = plans.SHORTEST_LIMIT,
    statistic: Expression = "tempo",
    category: Expression = "genre",
    predicate: Expression = plans.RECENT_PREDICATE,
    matching_sort_by: Expression = "release_year",
    matching_limit: int = plans.EARLIEST_LIMIT,
    append: bool = False,
) -> None:
    """Overwrite the song table and write its four reports using the given columns.

    With `append`, keep the existing songs and add those from unprocessed files.
    """
    if not append:
        draft.drop("song", "song_file", "song_quarantine")
    append_songs(draft, delivery)
    songs = draft.table("song").select("song_id", *SONGS.columns)
    frequencies = plans.category_frequency(songs, category)
    write_reports(
        draft,
        first_songs=plans.get_first_n(songs, sort_by, limit),
        first_matching_songs=plans.get_first_n(
            songs, matching_sort_by, matching_limit, predicate
        ),
        song_stats=statistics(songs, statistic),
        song_frequency=with_row_ids(frequencies, "rank_no", ["category"]),
    )
