"""Executor-side I/O for listing, reading and writing delivered files.

Spark's built-in readers silently skip every file whose name starts with `_`, even when given its
full path. Suppliers do use such names, so tasks access the files through Arrow's file systems.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from tallyshed.sources.binary import make_json_converter

Batches = Iterator[pa.RecordBatch]

FILES_PER_BATCH = 64
BYTES_PER_BATCH = 2 << 20
ENTRIES_PER_BATCH = 10_000
WRITE_BUFFER_BYTES = 1 << 18
# Remote stores have high latency but handle concurrent requests well.
REMOTE_REQUESTS = 16
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileSystemCache(dict):
    """Arrow file systems keyed by `scheme://authority`, each opened once per task."""

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = location.partition("://")
        authority, _, path = rest.partition("/")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self:
            self[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self[root]
        return filesystem, f"{prefix.rstrip('/')}/{path}"

    def open(self, location: str) -> pa.NativeFile:
        filesystem, path = self.locate(location)
        return filesystem.open_input_file(path)

    def read(self, location: str) -> bytes:
        with self.open(location) as file:
            return file.read()

    @contextmanager
    def create(self, location: str) -> Iterator[pa.NativeFile]:
        # Write to a temporary file and rename it, so a task retry never truncates a file in use.
        filesystem, path = self.locate(location)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, buffer_size=WRITE_BUFFER_BYTES
        ) as file:
            yield file
        filesystem.move(temp_path, path)

    def write(self, location: str, payload: bytes) -> None:
        with self.create(location) as file:
            file.write(payload)


def _map_concurrently(action, locations: list[str], *arguments: list) -> list:
    if all(location.startswith("file:") for location in locations):
        return list(map(action, locations, *arguments))
    with ThreadPoolExecutor(REMOTE_REQUESTS) as pool:
        return list(pool.map(action, locations, *arguments))


def _rebatch_files(batches: Batches) -> Batches:
    """Split batches to cap file count and total `byte_count`. Oversized files are batched alone."""
    for batch in batches:
        start = total_bytes = 0
        for i, size in enumerate(batch["byte_count"].fill_null(0).to_pylist()):
            if i > start and (
                i - start == FILES_PER_BATCH or total_bytes + size > BYTES_PER_BATCH
            ):
                yield batch.slice(start, i - start)
                start, total_bytes = i, 0
            total_bytes += size
        if batch.num_rows:
            yield batch.slice(start)


def expand_folders(batches: Batches, recursive: bool) -> Batches:
    """Replace each folder in the (location, byte_count, revision) rows with its entries.

    A null `byte_count` marks a folder. Names that start with a dot are skipped.
    """
    fs_cache = FileSystemCache()
    for batch in batches:
        yield batch.filter(batch["byte_count"].is_valid())
        for folder in batch.filter(batch["byte_count"].is_null())[
            "location"
        ].to_pylist():
            filesystem, path = fs_cache.locate(folder)
            entries = [
                {
                    "location": folder + relative_path,
                    "byte_count": entry.size if entry.is_file else None,
                    "revision": entry.mtime_ns,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
                if "/." not in (relative_path := entry.path[len(path) :])
            ]
            yield from pa.Table.from_pylist(entries, batch.schema).to_batches(
                ENTRIES_PER_BATCH
            )


def write_files(batches: Batches) -> Batches:
    """Write each row's `payload` to its `location`, and yield the remaining columns."""
    fs_cache = FileSystemCache()
    for files in _rebatch_files(batches):
        _map_concurrently(
            fs_cache.write, files["location"].to_pylist(), files["payload"].to_pylist()
        )
        yield files.drop_columns(["location", "payload"])


def add_digests(batches: Batches) -> Batches:
    """Add the SHA-256 `digest` of the file at each row's `location`."""
    fs_cache = FileSystemCache()

    def compute_digest(location: str) -> str:
        return hashlib.sha256(fs_cache.read(location)).hexdigest()

    for batch in batches:
        digests = _map_concurrently(compute_digest, batch["location"].to_pylist())
        yield batch.append_column("digest", pa.array(digests, pa.string()))


def fetch_as_text(batches: Batches, trusted: bool) -> Batches:
    """Replace each file's `payload` or `location` with its text bytes, or an error in `problem`."""
    fs_cache = FileSystemCache()
    convert = make_json_converter(trusted)
    for files in _rebatch_files(batches):
        source_column = "payload" if "payload" in files.schema.names else "location"
        payloads = files[source_column].to_pylist()
        if source_column == "location":
            payloads = _map_concurrently(fs_cache.read, payloads)
        texts, errors = zip(*map(convert, files["file_kind"].to_pylist(), payloads))
        yield (
            files.drop_columns([source_column])
            .append_column("payload", pa.array(texts, pa.binary()))
            .append_column("problem", pa.array(errors, pa.string()))
        )
