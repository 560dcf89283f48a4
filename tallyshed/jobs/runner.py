"""Run the five end-to-end jobs from an input directory to an output directory.

The input directory has one subdirectory per delivery. Each job writes to its own store in the
output directory.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyshed.jobs import books, cars, products, sales, songs
from tallyshed.jobs.reporting import Style
from tallyshed.sinks.store import Store, Version
from tallyshed.sources.deliveries import from_folder
from tallyshed.sources.tables import read_tables
from tallyshed.workspace import run_concurrently, temporary_stages

logger = logging.getLogger(__name__)

Options = Mapping[str, object]


@dataclass(frozen=True)
class Job:
    """A job's input subdirectory, entry point and main output tables."""

    delivery: str
    run: Callable[..., None]
    tables: tuple[str, ...]


JOBS = {
    "books_job": Job("book_files", books.run, ("book",)),
    "book_sales_job": Job("book_files", sales.run, ("sale",)),
    "songs_job": Job("song_files", songs.run, ("song",)),
    "products_job": Job("product_files", products.run, ("product",)),
    "cars_job": Job("car_files", cars.run, cars.TABLES),
}

# The bootstrap function and source tables for each job that supports appends.
ADOPTIONS = {
    "book_sales_job": (sales.adopt, ["book_sales"]),
    "songs_job": (songs.adopt, ["songs"]),
    "products_job": (products.adopt, ["products"]),
    "cars_job": (cars.adopt, ["car_makers", "car_models", "car_specs"]),
}


class JobsFailed(RuntimeError):
    """Raised after all jobs end if any failed. `errors` maps job names to their exceptions."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def get_job_store(spark: SparkSession, output_dir: str, name: str) -> Store:
    """Return the store where a job publishes its tables, reports and quarantined records."""
    return Store(spark, f"{output_dir}/{name}")


def adopt_tables(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> Version:
    """Bootstrap a job's store with copies of existing tables for later deliveries to append to.

    Raises `ValueError` if the store already has a version, as its ledger would not match the tables.
    """
    store, (adopt, tables) = get_job_store(spark, output_dir, name), ADOPTIONS[name]
    if store.current().number:
        raise ValueError(f"{store.root} holds tables already")
    with store.publishing() as draft:
        adopt(draft, *read_tables(spark, data_dir, *tables))
    return store.current()


def run_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    name: str,
    options: Options | None = None,
    force: bool = False,
    style: Style = Style(),
) -> bool:
    """Run a job unless it already completed with the same files and options. Return whether it ran.

    The input fingerprint is committed atomically with the results, so an interrupted job never
    exposes partial output to readers.
    """
    job = JOBS[name]
    store = get_job_store(spark, output_dir, name)
    options = options or {}
    with temporary_stages(spark):
        delivery = from_folder(spark, f"{input_dir}/{job.delivery}")
        settings = json.dumps([options, asdict(style)], sort_keys=True, default=str)
        fingerprint = f"{_compute_fingerprint(delivery)} {settings}"
        if not force and store.current().facts.get("finished_on") == fingerprint:
            return False
        with store.publishing(finished_on=fingerprint, style=asdict(style)) as draft:
            job.run(draft, delivery, **options)
    return True


def run_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    names: Iterable[str] = tuple(JOBS),
    options: Mapping[str, Options] | None = None,
    force: bool = False,
    style: Style = Style(),
) -> dict[str, bool]:
    """Run several jobs concurrently. If any fail, raise `JobsFailed` once all have ended."""
    names, errors = list(dict.fromkeys(names)), {}

    def try_run_job(name: str) -> bool:
        try:
            job_options = (options or {}).get(name)
            did_run = run_job(
                spark, input_dir, output_dir, name, job_options, force, style
            )
        except Exception as error:
            logger.exception("%s failed", name)
            errors[name] = error
            return False
        logger.info("%s %s", name, "finished" if did_run else "had finished before")
        return did_run

    results = run_concurrently(spark, (partial(try_run_job, name) for name in names))
    if errors:
        raise JobsFailed(errors) from next(iter(errors.values()))
    return dict(zip(names, results))


def _compute_fingerprint(delivery: DataFrame) -> str:
    """Hash file metadata to detect added, removed or modified files without opening them."""
    file_hash = xxhash64("file_key", "file_kind", "byte_count", "revision")
    file_count, combined_hash = delivery.agg(count("*"), bit_xor(file_hash)).first()
    return f"{file_count}:{combined_hash}"
