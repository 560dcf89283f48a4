"""Represent a delivery as a DataFrame with one row per file.

Every delivery has `file_id` (the file's order), `file_key` (an identifier that is stable across
deliveries), `file_name`, `file_kind`, `byte_count` and `revision` (a number that changes with the
content). Folder deliveries also have the file's `location`, and archive table deliveries its
`payload`. No file is opened until its records are read, so filtering is cheap.

In an archive or a manifest the revision depends only on the content, so it also serves as the
`digest`. In a plain folder it is a timestamp, and `with_digests` has to read the files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    format_string,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substr,
    substring_index,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from tallyshed import paths
from tallyshed.operators.numbering import with_row_ids
from tallyshed.sources import file_tasks
from tallyshed.workspace import materialize, get_shuffle_task_count

KINDS_BY_SUFFIX = {
    "msgpack": "msgpack",
    "pkl": "pickle",
    "pickle": "pickle",
    "json": "json",
    "csv": "csv",
    "txt": "lines",
    "text": "blocks",
}
UNKNOWN_KIND = "unknown"

MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = (
    "file_id bigint, file_name string, file_kind string, byte_count bigint, revision bigint,"
    " path string"
)
_ENTRY_SCHEMA = "location string, byte_count bigint, revision bigint"
_FILES_PER_SUBFOLDER = 4096


def from_archive(archive: DataFrame) -> DataFrame:
    """Build a delivery from an archive table of (file_id, file_name, file_kind, payload)."""
    return archive.withColumns(
        {
            "file_key": col("file_id").cast("string"),
            "byte_count": octet_length("payload").cast("bigint"),
            "revision": xxhash64("payload"),
            "digest": F.hex(xxhash64("payload")),
        }
    )


def from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build a delivery from a folder and its subfolders, including names that start with `_`.

    If the folder has a `manifest.parquet`, it is used instead of listing the files. Otherwise, a
    file's kind is inferred from its suffix, its key is its relative path, and files are ordered by
    subfolder, then by the last number in their name, then by name.
    """
    root = paths.qualify_path(spark, folder)
    if not paths.exists(spark, root):
        raise FileNotFoundError(f"no delivery folder at {folder}")
    if not paths.exists(spark, f"{root}/{MANIFEST}"):
        return _list_files(spark, root)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    return manifest.withColumns(
        {
            "file_key": col("file_id").cast("string"),
            "location": concat(lit(f"{root}/"), "path"),
            "digest": F.hex(zeroifnull("revision")),
        }
    ).drop("path")


def with_digests(files: DataFrame) -> DataFrame:
    """Read each file of a folder delivery and add its content `digest`."""
    repartitioned = files.repartition(
        get_shuffle_task_count(files.sparkSession), "location"
    )
    schema = f"{files.schema.toDDL()}, digest string"
    return materialize(
        repartitioned.mapInArrow(file_tasks.add_digests, schema), "digests"
    )


def unpack(archive: DataFrame, folder: str) -> None:
    """Restore an archived delivery to a new folder, byte for byte, with a manifest.

    File names are suffixed with the file id, since they may repeat, and sanitized to prevent path
    traversal. The manifest is committed only after all files are written.
    """
    root = paths.qualify_path(archive.sparkSession, folder)
    if paths.exists(archive.sparkSession, root):
        raise FileExistsError(f"{folder} exists already")
    safe_name = left(regexp_replace("file_name", r"[^\w.-]", "-"), lit(200))
    stem, suffix = (
        regexp_extract(safe_name, r"(.*?)(\.\w+)?\z", group) for group in (1, 2)
    )
    subfolder = expr(f"file_id div {_FILES_PER_SUBFOLDER}")
    path = format_string("%08d/%s.%d%s", subfolder, stem, "file_id", suffix)
    files = from_archive(archive).select(
        "file_id",
        "file_name",
        "file_kind",
        "byte_count",
        "revision",
        path.alias("path"),
        concat(lit(f"{root}/"), path).alias("location"),
        "payload",
    )
    files.mapInArrow(file_tasks.write_files, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/{MANIFEST}"
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively, parallelized by subfolder, and assign file ids."""
    entries = (
        spark.createDataFrame([(root, None, None)], _ENTRY_SCHEMA)
        .mapInArrow(partial(file_tasks.expand_folders, recursive=False), _ENTRY_SCHEMA)
        .repartition(get_shuffle_task_count(spark), "location")
        .mapInArrow(partial(file_tasks.expand_folders, recursive=True), _ENTRY_SCHEMA)
        .filter(col("byte_count").isNotNull())
    )
    kinds = create_map(
        *(lit(text) for pair in KINDS_BY_SUFFIX.items() for text in pair)
    )
    suffix = lower(regexp_extract("location", r"\.(\w+)\z", 1))
    files = materialize(entries, "listing").withColumns(
        {
            "file_key": substr("location", lit(len(root) + 2)),
            "file_name": substring_index("location", "/", -1),
            "file_kind": coalesce(try_element_at(kinds, suffix), lit(UNKNOWN_KIND)),
        }
    )
    subfolder = regexp_replace("file_key", r"[^/]*\z", "")
    sequence_no = regexp_substr("file_name", lit(r"[0-9]+(?=[^0-9]*\z)")).try_cast(
        "bigint"
    )
    return with_row_ids(files, "file_id", [subfolder, sequence_no, "file_name"])
