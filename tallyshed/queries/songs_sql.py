"""DuckDB SQL for the song reports."""

from tallyshed.queries.support_sql import normalise_sql, stats_sql, top_k_sql


def _build_profile_query(column: str, default: str) -> str:
    numeric_expr = f"{column}::DOUBLE" if default == "0" else "NULL::DOUBLE"
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(*) FILTER ({column} = {default}) AS default_count,
       count(DISTINCT {column}) AS distinct_count,
       min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value
FROM songs
"""


SONGS_SHORTEST = top_k_sql("songs", "duration_ms NULLS FIRST, song_id", 76)

SONGS_EARLIEST_AFTER_2000 = top_k_sql(
    "songs WHERE release_year > 2000", "release_year, song_id", 81
)

SONGS_TEMPO_STATS = f"SELECT {stats_sql('tempo', 'tempo')} FROM songs"

SONGS_GENRE_FREQUENCY = (
    "SELECT genre AS category, count(genre) AS frequency FROM songs GROUP BY 1"
)

SONGS_EXPRESSION_REPORT = f"""
SELECT (floor(tempo / 20) * 20)::BIGINT AS group_value, count(*) AS row_count,
       {stats_sql("duration_ms / 60000", "value")}
FROM songs WHERE release_year > 2000 AND NOT is_explicit GROUP BY 1
"""

SONGS_DROP_RELOADS = """
SELECT min(song_id) AS song_id, * EXCLUDE (song_id), count(*) AS copies FROM songs GROUP BY ALL
"""

SONGS_COLUMN_PROFILE = "UNION ALL".join(
    _build_profile_query(column, default)
    for default, columns in {
        "''": ("artist", "song", "genre"),
        "0": ("duration_ms", "release_year", "tempo", "instrumentalness", "loudness"),
        "false": ("is_explicit",),
    }.items()
    for column in columns
)

SONG_GENRE_TAGS = """
WITH links AS (
    SELECT DISTINCT song_id, artist, tempo, trim(piece, ' ') AS tag
    FROM (SELECT *, unnest(string_split(genre, ',')) AS piece FROM songs)
    WHERE tag NOT IN ('', '(untagged)')
)
SELECT tag, count(*) AS song_count, count(*) FILTER (tags = 1) AS sole_count,
       count(DISTINCT artist) AS artist_count, avg(tempo) AS avg_tempo
FROM (SELECT *, count(*) OVER (PARTITION BY song_id) AS tags FROM links) GROUP BY tag
"""

ARTIST_DIMENSION_BUILD = """
SELECT song_id, dense_rank() OVER (ORDER BY artist NULLS FIRST) AS artist_id, artist FROM songs
"""

ARTIST_SPELLINGS = f"""
SELECT artist, count(*) AS row_count,
       first(artist) OVER (PARTITION BY {normalise_sql("artist")}
                           ORDER BY count(*) DESC, artist) AS usual_spelling
FROM songs GROUP BY artist QUALIFY artist <> usual_spelling
"""

FILTER_EXPRESSION = "SELECT * FROM songs WHERE release_year > 2000"

FREQUENCY_NON_NULL = (
    "SELECT artist AS category, count(artist) AS frequency FROM songs GROUP BY 1"
)

TOP_K_ASC = top_k_sql("songs", "loudness NULLS FIRST, song_id", 76)

FILTERED_TOP_K_ASC = top_k_sql(
    "songs WHERE tempo > 0 AND instrumentalness > 0.5", "tempo, song_id", 81
)
