"""Run jobs end to end on archived deliveries and stored tables, and summarise their output."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyshed.jobs.documents import write_documents
from tallyshed.jobs.runner import JOBS, adopt_tables, get_job_store, run_job, run_jobs
from tallyshed.operators.numbering import get_max_id
from tallyshed.operators.reports import resolve_expression
from tallyshed.queries.support import inbox, create_store, publish, unpack_deliveries
from tallyshed.sinks.store import Version
from tallyshed.sources.documents import read_scalars
from tallyshed.sources.feeds import DELIVERIES
from tallyshed.sources.tables import read_tables
from tallyshed.workspace import scratch_folder, run_concurrently


def books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue from MessagePack files, overwrite the table and publish four reports."""
    table = _run_job(spark, data_dir, "books_job").table
    return _union_reports(
        "report string, item bigint, label string, figure double",
        top_viewed=table("top_viewed").select("rank_no", "title", "view_count"),
        well_rated=table("well_rated").select("rank_no", "title", "view_count"),
        genre_frequency=table("genre_frequency"),
        rating_stats=_unpivot_stats(table("rating_stats")),
    )


def book_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load books and pickled sales, store the sales and publish three reports on their join."""
    table = _run_job(spark, data_dir, "book_sales_job").table
    genres = table("genre_prices")
    extremes = table("price_extremes")
    null = lit(None)
    return _union_reports(
        "report string, label string, price double, pair_count bigint",
        genre=genres.select("genre", "avg_price", "sale_count"),
        cheapest=extremes.select("cheapest_title", "cheapest_price", null),
        dearest=extremes.select("dearest_title", "dearest_price", null),
        listing=genres.select(null, null, zeroifnull(F.sum("pair_count"))),
    )


def songs_job(
    spark: SparkSession, data_dir: str, **options: Column | str | int
) -> DataFrame:
    """Load songs from three file formats into one table, assign IDs and publish four reports.

    Accepts the column, predicate and limit options of `tallyshed.jobs.songs.run`. For ranked
    songs, `figure` holds the sort key, or null if the key is not numeric.
    """
    table = _run_job(spark, data_dir, "songs_job", **options).table
    first_songs = table("first_songs")
    matching_songs = table("first_matching_songs")
    null = lit(None)
    sort_key = resolve_expression(first_songs, options.get("sort_by", "duration_ms"))
    matching_sort_key = resolve_expression(
        matching_songs, options.get("matching_sort_by", "release_year")
    )
    return _union_reports(
        "report string, item bigint, song_id bigint, label string, figure double",
        shortest=first_songs.select("rank_no", "song_id", "song", sort_key),
        after_2000=matching_songs.select(
            "rank_no", "song_id", "song", matching_sort_key
        ),
        tempo_stats=_unpivot_stats(table("song_stats")).select(
            "item", null, "label", "figure"
        ),
        genre_frequency=table("song_frequency").select(
            "rank_no", null, "category", "frequency"
        ),
    )


def products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products, apply the CSV change log in order, and publish the table with four reports."""
    return _run_job(spark, data_dir, "products_job").table("product")


def cars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load car models and specifications into five tables and publish six reports."""
    table = _run_job(spark, data_dir, "cars_job").table
    makers = table("maker").toDF("maker_id", "name")
    null = lit(None)
    sales = table("maker_sales").join(makers, equal_null("maker_name", "name"))
    return _union_reports(
        "report string, ref_id bigint, label string, figure double",
        best_sellers=table("best_sellers").select(
            "maker_id", "model_name", "sales_in_thousands"
        ),
        top_priced=table("top_priced").select(
            "car_id", "vehicle_type", "price_in_thousands"
        ),
        type_counts=table("type_counts").select(null, "vehicle_type", "car_count"),
        maker_sales=sales.select("maker_id", "maker_name", "avg_sales_in_thousands"),
        largest_engine=table("largest_engine").select(
            "car_id", "vehicle_type", "engine_size"
        ),
        long_bodies=table("long_bodies").select("car_id", null, "body_length"),
    )


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs, restarting after the first, and return row counts for the nine tables."""
    input_dir = unpack_deliveries(spark, data_dir, *DELIVERIES)
    output_dir = scratch_folder(spark, "output")
    run_jobs(spark, input_dir, output_dir, ["books_job"])
    run_jobs(spark, input_dir, output_dir)

    counts = []
    for name, job in JOBS.items():
        version = get_job_store(spark, output_dir, name).current()
        for table in job.tables:
            counts.append(
                version.table(table).select(lit(name), lit(table), count("*"))
            )
    return reduce(DataFrame.union, counts).toDF("job_name", "stored_table", "row_count")


def run_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a delivery into the stored songs and products, as `run --append` does.

    The later change logs are withheld until the second run, and the third run has no new input.
    Returns the final rows of both tables, with appended rows flagged by `is_new`.
    """
    job_names = ["songs_job", "products_job"]
    output_dir = scratch_folder(spark, "output")
    song_files, product_files = read_tables(
        spark, data_dir, "song_files", "product_files"
    )
    is_change_log = col("file_kind") == "csv"
    median_file_id = (
        product_files.filter(is_change_log)
        .agg(percentile_approx("file_id", 0.5))
        .first()[0]
    )
    early_files = product_files.filter(
        ~is_change_log | (col("file_id") <= lit(median_file_id))
    )

    bootstrap_tasks = [
        partial(adopt_tables, spark, data_dir, output_dir, name) for name in job_names
    ]
    unpack_tasks = [
        partial(inbox, spark, song_files=song_files, product_files=files)
        for files in (early_files, product_files)
    ]
    *initial_versions, partial_dir, full_dir = run_concurrently(
        spark, bootstrap_tasks + unpack_tasks
    )
    for input_dir in (partial_dir, full_dir, full_dir):
        run_jobs(
            spark,
            input_dir,
            output_dir,
            job_names,
            dict.fromkeys(job_names, {"append": True}),
        )

    def flag_new_rows(name: str, initial_version: Version) -> DataFrame:
        [table] = JOBS[name].tables
        df = get_job_store(spark, output_dir, name).current().table(table)
        key = f"{table}_id"
        return df.select(
            lit(table).alias("stored_table"),
            col(key).alias("row_id"),
            (col(key) >= initial_version.facts[f"next_{key}"]).alias("is_new"),
            *df.drop(key).columns,
        )

    songs, products = map(flag_new_rows, job_names, initial_versions)
    return songs.unionByName(products, allowMissingColumns=True)


def cars_append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery to the five stored car tables and return their rows.

    Existing IDs and foreign keys are preserved. The six reports are refreshed in the same version.
    """
    output_dir = scratch_folder(spark, "output")
    initial_version = adopt_tables(spark, data_dir, output_dir, "cars_job")
    run_job(
        spark,
        unpack_deliveries(spark, data_dir, "car_files"),
        output_dir,
        "cars_job",
        {"append": True},
    )

    table = get_job_store(spark, output_dir, "cars_job").current().table
    null = lit(None)
    is_new_maker = col("maker_id") > get_max_id(
        initial_version.table("maker"), "maker_id"
    )
    is_new_model = isnotnull("file_id")
    is_new_car = col("car_id") >= initial_version.facts["next_car_id"]
    return _union_reports(
        "stored_table string, ref_id bigint, label string, figure double, is_new boolean",
        maker=table("maker").select("maker_id", "maker_name", null, is_new_maker),
        model=table("model").select(
            "maker_id", "model_name", "sales_in_thousands", is_new_model
        ),
        detail=table("detail").select(
            "car_id", "vehicle_type", "price_in_thousands", is_new_car
        ),
        dimension=table("dimension").select("car_id", null, "body_length", is_new_car),
        performance=table("performance").select(
            "car_id", null, "fuel_efficiency", is_new_car
        ),
    )


def publish_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 19 reports on the stored tables as JSON documents and return every scalar."""
    version = publish(create_store(spark), write_documents, data_dir)
    return read_scalars(spark, map(version.report_folder, version.reports))


def _run_job(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> Version:
    output_dir = scratch_folder(spark, "output")
    run_job(
        spark,
        unpack_deliveries(spark, data_dir, JOBS[name].delivery),
        output_dir,
        name,
        options,
    )
    return get_job_store(spark, output_dir, name).current()


def _union_reports(schema: str, **reports: DataFrame) -> DataFrame:
    """Tag each report with its name, cast it to `schema` by position and union the results."""
    target_schema = StructType.fromDDL(schema)
    typed_columns = [
        col(field.name).try_cast(field.dataType) for field in target_schema
    ]
    tagged_reports = (
        df.select(lit(name), "*").toDF(*target_schema.names)
        for name, df in reports.items()
    )
    return reduce(DataFrame.union, (df.select(*typed_columns) for df in tagged_reports))


def _unpivot_stats(stats: DataFrame) -> DataFrame:
    """Unpivot a single row of sum, min, max and mean into four (item, label, figure) rows."""
    labelled_columns = zip(("sum", "min", "max", "mean"), stats.columns)
    structs = (
        struct(lit(position), lit(label), col(name).cast("double").alias("figure"))
        for position, (label, name) in enumerate(labelled_columns, 1)
    )
    return stats.select(inline(array(*structs)).alias("item", "label", "figure"))
