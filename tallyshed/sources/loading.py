"""Load a feed, splitting its records into typed, accepted rows and rejects with a reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, isnull, when

from tallyshed.operators.conform import conform
from tallyshed.operators.numbering import with_presorted_row_ids
from tallyshed.operators.projection import with_pushdown_barrier
from tallyshed.sources.dealing import distribute_files, load_order
from tallyshed.sources.feeds import Feed
from tallyshed.sources.records import select_feed_files, read_fields, record_text
from tallyshed.workspace import materialize

POSITION_COLUMNS = ("file_id", "record_no")
REJECT_COLUMNS = (
    "file_id",
    "file_key",
    "file_name",
    "record_no",
    "reason",
    "faults",
    "record",
)


class InvalidDeliveryError(ValueError):
    """Raised when a strict load encounters an invalid record or file."""


@dataclass(frozen=True)
class LoadResult:
    """Accepted and rejected records. Both read one staged result, so no file is decoded twice.

    Attributes:
        accepted: the id column if requested, `file_id`, `record_no` and the typed columns.
        rejected: `file_id`, `file_name`, `record_no`, `reason`, all `faults` and the `record`.
    """

    accepted: DataFrame
    rejected: DataFrame


def validate_records(files: DataFrame, feed: Feed, trusted: bool = False) -> DataFrame:
    """Lazily parse and cast all records, adding a rejection `reason` that is null if valid."""
    typed = conform(read_fields(files, feed, trusted), feed.fields)
    # A record with the wrong field count is misaligned, so its field-level errors are meaningless.
    typed = typed.withColumn("faults", when(isnull("reason"), col("faults")))
    validated = with_pushdown_barrier(
        typed, "reason", coalesce("reason", get("faults", 0)["reason"])
    )
    return validated.withColumn(
        "record", when(isnotnull("reason"), record_text(col("record")))
    )


def find_rejects(delivery: DataFrame, feed: Feed) -> DataFrame:
    """Lazily return the records a load would reject, without staging the accepted ones."""
    validated = validate_records(select_feed_files(delivery, feed), feed)
    return validated.filter(isnotnull("reason")).select(*REJECT_COLUMNS)


def load(
    delivery: DataFrame,
    feed: Feed,
    id_column: str | None = None,
    *,
    first_id: int = 1,
    strict: bool = False,
    trusted: bool = False,
) -> LoadResult:
    """Decode a feed's files from a delivery into typed records.

    Files are partitioned in load order before they are parsed. Their records are then already in
    order across partitions, so assigning ids needs no shuffle.

    Args:
        id_column: if given, numbers the accepted records from `first_id` in load order.
        strict: raise `InvalidDeliveryError` instead of returning rejects.
        trusted: allow pickles to reference classes and functions, which executes that code.
    """
    partitioned = distribute_files(
        select_feed_files(delivery, feed), feed, ordered=bool(id_column)
    )
    validated = validate_records(partitioned, feed, trusted)

    is_valid = isnull("reason")
    if id_column:
        ordered = validated.sortWithinPartitions(
            ~is_valid, *load_order(feed), "record_no"
        )
        staged = with_presorted_row_ids(ordered, id_column, first_id, among=is_valid)
    else:
        staged = materialize(validated, "loaded")

    rejected = staged.filter(~is_valid).select(*REJECT_COLUMNS)
    if strict and (reject := rejected.orderBy(*POSITION_COLUMNS).first()):
        raise InvalidDeliveryError(
            f"{reject.file_name}, record {reject.record_no}: {reject.reason}: {reject.record}"
        )
    id_columns = [id_column] if id_column else []
    return LoadResult(
        staged.filter(is_valid).select(*id_columns, *POSITION_COLUMNS, *feed.columns),
        rejected,
    )
