"""Convert a crawl's legacy ARC files to WARC, deduplicating payloads.

Files are the unit of work and are streamed, so a task holds one record at a time. A first pass
indexes the records. Spark groups that index by payload digest to choose which record of a group
keeps the payload, and a second pass rewrites each file using its list of revisit records. Payloads
are never shuffled.

Input files are listed in a DataFrame with a `location` column of full URIs. Duplicate and null
locations are dropped.
"""

import gzip
import hashlib
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    struct,
    to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshed import paths
from tallyshed.llm import arc, warc
from tallyshed.llm.batches import BYTES_PER_CHUNK
from tallyshed.operators.skew import lookup_join
from tallyshed.sources.file_tasks import FileSystemCache
from tallyshed.workspace import materialize, get_shuffle_task_count

_RECORD_SCHEMA = (
    "location string, record_id string, record_type string, url string, date string,"
    " http_headers string, payload_bytes bigint, payload_digest string"
)
_ROWS_PER_BATCH = 2000


@dataclass(frozen=True)
class ConversionResult:
    """The output files and parse errors of an ARC to WARC conversion."""

    files: DataFrame
    """One row per ARC file: its `source`, the WARC's `location`, `n_records` and `n_revisits`."""
    problems: DataFrame
    """The `location`, `offset` and `problem` of each corrupt byte range that was skipped."""


def convert_arc_to_warc(
    files_df: DataFrame,
    folder: str,
    min_dedup_bytes: int | None = 0,
    precedence: Column | None = None,
    level: int = 3,
) -> ConversionResult:
    """Write one WARC file, gzipped record by record, for each ARC file.

    Each file is written atomically, and a retried task writes the same bytes. An empty ARC file
    produces an empty WARC file.

    Args:
        folder: the output directory, which must not exist yet.
        min_dedup_bytes: the minimum payload size to deduplicate; None disables deduplication.
        precedence: an expression over the columns of `index_arc`. Among records with the same
            payload, the one with the highest value keeps it (by default the earliest record).
            Ties are broken by record id.
        level: the gzip compression level.
    """
    spark = files_df.sparkSession
    if paths.exists(spark, folder):
        raise FileExistsError(folder)
    index_df = materialize(index_arc(files_df), "arc-index")
    precedence = (
        -unix_seconds(to_timestamp("date")) if precedence is None else precedence
    )
    plans_df = _distinct_locations(files_df).join(
        _find_revisits(index_df, min_dedup_bytes, precedence), "location", "left"
    )
    convert_file = partial(
        _convert_file, folder=paths.qualify_path(spark, folder), level=level
    )
    schema = "source string, location string, n_records bigint, n_revisits bigint"
    return ConversionResult(
        materialize(_flat_map_files(plans_df, convert_file, schema), "warc-files"),
        index_df.filter(isnotnull("problem")).select("location", "offset", "problem"),
    )


def index_arc(files_df: DataFrame) -> DataFrame:
    """Return one row of WARC metadata per ARC record, plus one row per corrupt byte range."""
    return _flat_map_files(
        _distinct_locations(files_df),
        _index,
        f"{_RECORD_SCHEMA}, offset bigint, problem string",
    )


def read_warc(files_df: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Return one row per WARC record, with its `refers_to` id and optionally its `payload`.

    A revisit record has no payload but carries the original's digest. A corrupt file fails the job.
    """
    schema = (
        f"{_RECORD_SCHEMA}, refers_to string" + ", payload binary" * include_payloads
    )
    return _flat_map_files(_distinct_locations(files_df), _read, schema)


def _find_revisits(
    index_df: DataFrame, min_dedup_bytes: int | None, precedence: Column
) -> DataFrame:
    """Return each file's revisit offsets and the original records they refer to."""
    candidates_df = index_df.filter(
        isnotnull("payload_digest") & (col("payload_bytes") >= min_dedup_bytes)
    )
    payload_keys = ["payload_digest", "payload_bytes"]
    sort_key = struct(precedence.alias("precedence"), "record_id", "url", "date")
    originals_df = candidates_df.groupBy(*payload_keys).agg(
        F.max(sort_key).alias("whole"), count("*").alias("copies")
    )
    revisit = struct("offset", "whole.record_id", "whole.url", "whole.date")
    return (
        lookup_join(
            candidates_df,
            originals_df.filter("copies > 1"),
            payload_keys,
            spread_by="record_id",
        )
        .filter("record_id != whole.record_id")
        .groupBy("location")
        .agg(collect_list(revisit).alias("revisits"))
    )


def _distinct_locations(files_df: DataFrame) -> DataFrame:
    return files_df.select("location").dropna().distinct()


def _flat_map_files(
    files_df: DataFrame, process_file: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Repartition the files, call `process_file` with each row's columns, and batch the output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        systems = FileSystemCache()
        rows = []
        buffered_bytes = 0
        file_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for row in (
            row for file_row in file_rows for row in process_file(systems, **file_row)
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if len(rows) == _ROWS_PER_BATCH or buffered_bytes >= BYTES_PER_CHUNK:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.repartition(
        get_shuffle_task_count(files_df.sparkSession)
    ).mapInArrow(process_partition, schema)


def _record_to_row(record: warc.Record, location: str) -> dict:
    return {
        "location": location,
        "record_id": record.fields.get("WARC-Record-ID"),
        "record_type": record.fields.get("WARC-Type"),
        "url": record.fields.get("WARC-Target-URI"),
        "date": record.fields.get("WARC-Date"),
        "http_headers": record.http_headers.decode("latin-1"),
        "payload_bytes": len(record.payload),
        "payload_digest": record.fields.get("WARC-Payload-Digest"),
        "refers_to": record.fields.get("WARC-Refers-To"),
    }


def _index(systems: FileSystemCache, location: str) -> Iterator[dict]:
    with systems.open(location) as file:
        for record in arc.read_records(file):
            row = {
                "location": location,
                "offset": record.offset,
                "problem": record.problem,
            }
            if not record.problem:
                row |= _record_to_row(warc.from_arc(record, location), location)
            yield row


def _convert_file(
    systems: FileSystemCache,
    location: str,
    revisits: list[dict] | None,
    folder: str,
    level: int,
) -> Iterator[dict]:
    originals_by_offset = {revisit.pop("offset"): revisit for revisit in revisits or ()}
    stem = posixpath.basename(location).removesuffix(".gz").removesuffix(".arc")
    # Append a hash of the location, since files in different folders may have the same name.
    output_path = (
        f"{folder}/{stem}-{hashlib.sha1(location.encode()).hexdigest()[:16]}.warc.gz"
    )
    record_count = 0
    with systems.open(location) as source, systems.create(output_path) as sink:
        for arc_record in arc.read_records(source):
            if not arc_record.problem:
                warc_record = warc.from_arc(arc_record, location)
                if arc_record.offset in originals_by_offset:
                    warc_record = warc_record.as_revisit(
                        **originals_by_offset[arc_record.offset]
                    )
                sink.write(gzip.compress(warc_record.to_bytes(), level, mtime=0))
                record_count += 1
    yield {
        "source": location,
        "location": output_path,
        "n_records": record_count,
        "n_revisits": len(originals_by_offset),
    }


def _read(systems: FileSystemCache, location: str) -> Iterator[dict]:
    with systems.open(location) as file:
        try:
            for record in warc.read_records(file):
                yield _record_to_row(record, location) | {"payload": record.payload}
        except (ValueError, *arc.CORRUPTION_ERRORS) as error:
            raise ValueError(f"{location} is not a sound WARC file: {error}") from error
