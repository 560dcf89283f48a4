"""Streaming ingestion of song files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyshed.sinks.store import Draft, Store
from tallyshed.sources.deliveries import from_archive
from tallyshed.sources.feeds import SONGS
from tallyshed.sources.loading import (
    POSITION_COLUMNS,
    REJECT_COLUMNS,
    validate_records,
    load,
)
from tallyshed.streaming.batches import publish_batches


def load_songs(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of (file_id, file_name, file_kind, payload) into `song`, quarantining rejects."""
    if not store.current().number:
        template_df = validate_records(from_archive(files), SONGS)
        with store.publishing() as draft:
            draft.create(
                "song", template_df.select(*POSITION_COLUMNS, *SONGS.columns).schema
            )
            draft.create("song_quarantine", template_df.select(*REJECT_COLUMNS).schema)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        load_result = load(from_archive(batch_df), SONGS)
        draft.write(
            append={
                "song": load_result.accepted,
                "song_quarantine": load_result.rejected,
            }
        )

    return publish_batches(files, store, process_batch, every)
