"""Ingestion and reporting jobs for car models and specifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyshed.jobs.ledger import (
    build_ledger_rows,
    load_with_next_ids,
    get_next_id,
    find_unprocessed_files,
)
from tallyshed.jobs.reporting import write_reports
from tallyshed.operators.dimensions import (
    join_dimension,
    build_dimension,
    lookup_key,
    find_new_members,
)
from tallyshed.plans import cars as plans
from tallyshed.plans.audits import file_verdicts
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import CAR_MAKERS, CAR_MODELS, CAR_SPECS
from tallyshed.sources.loading import POSITION_COLUMNS, load
from tallyshed.sources.records import select_feed_files
from tallyshed.sources.tables import SCHEMAS
from tallyshed.workspace import run_concurrently, materialize

TABLES = ("maker", "model", *plans.SPEC_TABLES)
MODEL_COLUMNS = ("maker_id", "model_name", "sales_in_thousands", "year_resale_value")


def adopt(draft: Draft, makers: DataFrame, models: DataFrame, specs: DataFrame) -> None:
    """Bootstrap the five car tables from existing makers, models and wide specs, preserving ids.

    These models have no source file, so their `file_id` and `record_no` are null.
    """
    null_position_cols = (
        lit(None).cast("bigint").alias(name) for name in POSITION_COLUMNS
    )
    models_df = models.select(*null_position_cols, *MODEL_COLUMNS)
    draft.write(
        replace={"maker": makers, "model": models_df} | plans.split_specs(specs)
    )
    get_next_id(draft, "dimension", "car_id")


def replace_models(draft: Draft, delivery: DataFrame) -> None:
    """Overwrite `maker` and `model` from the delivery, linking them by `maker_id`."""
    load_result = load(delivery, CAR_MODELS)
    makers_df = build_dimension(load_result.accepted, "maker_id", "maker_name")
    models_df = join_dimension(load_result.accepted, makers_df, "maker_name").select(
        *POSITION_COLUMNS, *MODEL_COLUMNS
    )
    draft.write(
        replace={
            "maker": makers_df,
            "model": models_df,
            "model_quarantine": load_result.rejected,
        }
    )


def extend_makers(draft: Draft, stored: DataFrame, delivery: DataFrame) -> None:
    """Overwrite `maker` with the existing makers plus any new incoming ones, flagged `is_new`."""
    load_result = load(delivery, CAR_MAKERS)
    existing_df = stored.select("maker_id", "maker_name")
    new_makers_df = find_new_members(
        existing_df, load_result.accepted, "maker_id", "maker_name"
    )
    makers_df = existing_df.withColumn("is_new", lit(False)).union(
        new_makers_df.select("*", lit(True))
    )
    draft.write(replace={"maker": makers_df, "model_quarantine": load_result.rejected})


def replace_specs(draft: Draft, delivery: DataFrame) -> None:
    """Overwrite the wide `spec` table with incoming specs, assigning ids from 1 in load order."""
    load_result = load(delivery, CAR_SPECS, "car_id")
    draft.write(
        replace={"spec": load_result.accepted, "spec_quarantine": load_result.rejected}
    )


def replace_specs_by_file(
    draft: Draft, delivery: DataFrame, strict: bool = False
) -> None:
    """Overwrite `spec` from fully valid files only, and write each file's status to `spec_file`.

    In strict mode, any invalid record raises `InvalidDeliveryError` before anything is written.
    """
    load_result = load(delivery, CAR_SPECS, strict=strict)
    failed_files_df = materialize(
        load_result.rejected.select("file_id").distinct(), "failed-files"
    )
    files_df = select_feed_files(delivery, CAR_SPECS)
    draft.write(
        replace={
            "spec": load_result.accepted.join(failed_files_df, "file_id", "left_anti"),
            "spec_file": file_verdicts(
                files_df, load_result.accepted, load_result.rejected
            ),
            "spec_quarantine": load_result.rejected,
        }
    )


def append_cars(draft: Draft, delivery: DataFrame) -> None:
    """Incrementally load files not yet in the `car_file` ledger into the five car tables.

    Existing rows are never rewritten, and of the five tables only `maker` is read.
    """
    new_files_df = find_unprocessed_files(draft, "car_file", delivery)
    rejected_models_df, rejected_specs_df = run_concurrently(
        draft.spark,
        [
            lambda: _append_models(draft, new_files_df),
            lambda: _append_specs(draft, new_files_df),
        ],
    )
    draft.write(
        append={
            "car_file": build_ledger_rows(
                new_files_df, rejected_models_df.union(rejected_specs_df)
            )
        }
    )


def run(draft: Draft, delivery: DataFrame, append: bool = False) -> None:
    """Overwrite the five car tables and write the six reports.

    With `append`, keep the existing rows and load only unprocessed files.
    """
    if not append:
        draft.drop(*TABLES, "car_file", "model_quarantine", "spec_quarantine")
    append_cars(draft, delivery)
    models_df = draft.table("model").select(*MODEL_COLUMNS)
    detail_df = draft.table("detail")
    write_reports(
        draft,
        best_sellers=plans.best_sellers(models_df),
        top_priced=plans.top_priced(detail_df),
        type_counts=plans.count_by_type(detail_df),
        maker_sales=plans.maker_average(draft.table("maker"), models_df),
        largest_engine=plans.largest_engine(detail_df),
        long_bodies=plans.long_bodies(draft.table("dimension")),
    )


def _append_models(draft: Draft, files_df: DataFrame) -> DataFrame:
    """Append new makers, then models with the lowest matching `maker_id`; return rejected rows."""
    load_result = load(files_df, CAR_MODELS)
    draft.create("maker", SCHEMAS["car_makers"])
    new_makers_df = find_new_members(
        draft.table("maker"), load_result.accepted, "maker_id", "maker_name"
    )
    draft.write(append={"maker": new_makers_df})
    with_maker_id_df = lookup_key(
        load_result.accepted, draft.table("maker"), "maker_id", "maker_name"
    )
    models_df = with_maker_id_df.select(*POSITION_COLUMNS, *MODEL_COLUMNS)
    draft.write(append={"model": models_df, "model_quarantine": load_result.rejected})
    return load_result.rejected


def _append_specs(draft: Draft, files_df: DataFrame) -> DataFrame:
    """Append specs to the three narrow tables; return rejected rows."""
    # Use `dimension` for ids: it has a row for every car, while `detail` may not.
    load_result = load_with_next_ids(draft, "dimension", files_df, CAR_SPECS, "car_id")
    draft.write(
        append=plans.split_specs(load_result.accepted)
        | {"spec_quarantine": load_result.rejected}
    )
    return load_result.rejected
