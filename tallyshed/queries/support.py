"""Shared helpers for the built-in queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshed.jobs.reporting import write_reports
from tallyshed.sinks.store import Draft, Store, Version
from tallyshed.sources.deliveries import from_archive, from_folder, unpack
from tallyshed.sources.tables import read_table
from tallyshed.workspace import scratch_folder, run_concurrently, temporary_stages


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, scratch_folder(spark, "store"))


def publish(store: Store, job: Callable, *inputs: object, **options: object) -> Version:
    """Run a job on a draft of the store's next version and return the published version."""
    with temporary_stages(store.spark), store.publishing() as draft:
        job(draft, *inputs, **options)
    return store.version(draft.number)


def publish_table(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Publish a DataFrame as a table and read it back."""
    return publish(store, Draft.write, replace={name: df}).table(name)


def publish_report(name: str, df: DataFrame) -> DataFrame:
    """Publish a DataFrame in the named report's JSON format and return the published rows."""
    return publish(create_store(df.sparkSession), write_reports, **{name: df}).table(
        name
    )


def read_archived_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a delivery directly from its archive table."""
    return from_archive(read_table(spark, data_dir, name))


def unpack_deliveries(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Unpack archived deliveries to a new input directory, with one subdirectory per name."""
    return inbox(spark, **{name: read_table(spark, data_dir, name) for name in names})


def inbox(spark: SparkSession, **archives: DataFrame) -> str:
    """Unpack archive DataFrames to a new input directory, laid out as in `unpack_deliveries`."""
    input_dir = scratch_folder(spark, "input")
    run_concurrently(
        spark,
        (partial(unpack, archives[name], f"{input_dir}/{name}") for name in archives),
    )
    return input_dir


def unpack_and_read_delivery(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Unpack a delivery to a directory and read the extracted files."""
    return from_folder(spark, f"{unpack_deliveries(spark, data_dir, name)}/{name}")
