"""Backfill a streaming job from a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from tallyshed import paths
from tallyshed.workspace import scratch_folder

QueryStarter = Callable[[DataFrame], StreamingQuery]


def replay(
    df: DataFrame, query_starters: Sequence[QueryStarter], num_batches: int = 3
) -> None:
    """Replay all rows to streaming queries in batches, using a file source directory.

    Each query starter takes the stream and starts a query that stops once all available data is
    processed. The queries restart for each batch and resume from their checkpoints. Rows are
    replayed in storage order, so rows that were stored late also arrive late.
    """
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "replay")
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "_place", [n / num_batches for n in range(num_batches)], 0.01
    )
    batch_index_expr = sum(
        ((col("_place") > boundary).cast("int") for boundary in boundaries[1:]), lit(0)
    )
    batched_df = indexed_df.withColumn("instalment", batch_index_expr).drop("_place")
    batched_df.write.partitionBy("instalment").parquet(f"{replay_dir}/waiting")

    input_dir = f"{replay_dir}/inbox"
    paths.make_folder(spark, input_dir)
    stream = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    for batch_index in range(num_batches):
        staged_dir = f"{replay_dir}/waiting/instalment={batch_index}"
        if paths.exists(spark, staged_dir):
            paths.move(spark, staged_dir, f"{input_dir}/{batch_index}")
        for query in [start_query(stream) for start_query in query_starters]:
            query.awaitTermination()
