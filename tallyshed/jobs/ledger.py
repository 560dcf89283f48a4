"""Track a store's processed files and assigned ids to prevent duplicate loads and id reuse.

A file is identified by its key and content digest. Changed content under an existing name counts
as a new file; unchanged content with a newer timestamp does not. The ledger is committed together
with the data, so a restart never skips or duplicates a file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyshed.operators.numbering import get_max_id
from tallyshed.sinks.store import Draft
from tallyshed.sources.deliveries import with_digests
from tallyshed.sources.feeds import Feed
from tallyshed.sources.loading import LoadResult, load

_LEDGER_SCHEMA = (
    "file_key string, file_name string, byte_count bigint, revision bigint, digest string,"
    " unreadable_with string"
)


def find_unprocessed_files(
    draft: Draft, ledger_table: str, files_df: DataFrame, options: str = ""
) -> DataFrame:
    """Return the files not yet recorded in the ledger, with a `digest` column.

    An unreadable file is only retried with different `options`, so it is quarantined once.
    """
    draft.create(ledger_table, _LEDGER_SCHEMA)
    processed_df = draft.table(ledger_table).filter(
        coalesce("unreadable_with", lit(options)) == options
    )
    if "digest" not in files_df.columns:
        files_df = with_digests(
            files_df.join(
                processed_df, ["file_key", "byte_count", "revision"], "left_anti"
            )
        )
    return files_df.join(processed_df, ["file_key", "digest"], "left_anti")


def build_ledger_rows(
    files_df: DataFrame, rejected_df: DataFrame, options: str = ""
) -> DataFrame:
    """Build the ledger rows to append after loading the files from `find_unprocessed_files`."""
    unreadable_df = (
        rejected_df.filter(col("reason") == "unreadable").select("file_key").distinct()
    )
    return files_df.join(
        unreadable_df.withColumn("unreadable_with", lit(options)), "file_key", "left"
    )


def get_next_id(draft: Draft, table: str, id_column: str) -> int:
    """Return the id after the table's high-water mark, or 1 if the table does not exist.

    The table is scanned only once. The next id is then tracked as `next_<id_column>` in
    `draft.facts`, so it does not decrease when rows are deleted.
    """
    if table not in draft.tables:
        return 1
    metadata_key = f"next_{id_column}"
    if metadata_key not in draft.facts:
        draft.facts[metadata_key] = get_max_id(draft.table(table), id_column) + 1
    return draft.facts[metadata_key]


def load_with_next_ids(
    draft: Draft, table: str, files_df: DataFrame, feed: Feed, id_column: str
) -> LoadResult:
    """Load files, assign the table's next ids to their rows and advance the high-water mark."""
    first_id = get_next_id(draft, table, id_column)
    load_result = load(files_df, feed, id_column, first_id=first_id)
    draft.facts[f"next_{id_column}"] = first_id + load_result.accepted.count()
    return load_result
