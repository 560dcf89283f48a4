"""Impute missing labels: product categories and primary song genres.

Both use naive Bayes over tokens, where a token is a word or a binned numeric value. Training only
counts tokens, so it needs no iterations and is independent of partitioning. A missing feature
simply produces no token. Saved models include the tokenization stage, so they can score raw rows.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lit

from tallyshed.learning.holdout import with_holdout
from tallyshed.plans.songs import extract_primary_tag
from tallyshed.sinks.store import Draft, Version
from tallyshed.workspace import get_shuffle_task_count

SONG_FEATURES = ("duration_ms", "tempo", "instrumentalness", "loudness")

_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.05


def _bin_token_sql(name: str, scaled_expr: str) -> str:
    return f"'{name}=' || floor({scaled_expr})"


PRODUCT_TOKENS = rf"""concat(
    regexp_extract_all(lower(coalesce(product_name, '')), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0),
    array_compact(array(
        {_bin_token_sql("price", "2 * ln(price)")},
        {_bin_token_sql("quantity", "2 * ln(quantity)")})))"""

SONG_TOKENS = f"""array_compact(array(
    {_bin_token_sql("duration", "10 * ln(duration_ms)")},
    {_bin_token_sql("tempo", "20 * ln(tempo)")},
    {_bin_token_sql("instrumentalness", "10 * asinh(instrumentalness)")},
    {_bin_token_sql("loudness", "6 * asinh(loudness / 4)")}))"""


def fill_categories(draft: Draft, products: DataFrame) -> None:
    """Train on name, price and stock quantity, and write a predicted category for every product."""
    is_labelled = col("category") != ""
    dataset = with_holdout(products, is_labelled, ["product_id"])
    _train_and_predict(
        draft,
        dataset,
        "product_id",
        "category",
        "predicted_category",
        is_labelled,
        PRODUCT_TOKENS,
    )


def fill_genres(draft: Draft, songs: DataFrame) -> None:
    """Train on audio features, and write a predicted primary tag for every song.

    Songs with identical features stay in the same split, so duplicates don't inflate the accuracy.
    """
    is_labelled = isnotnull("main_tag")
    tagged_songs = songs.withColumn("main_tag", extract_primary_tag(col("genre")))
    dataset = with_holdout(tagged_songs, is_labelled, SONG_FEATURES)
    _train_and_predict(
        draft, dataset, "song_id", "main_tag", "predicted_tag", is_labelled, SONG_TOKENS
    )


def load_model(version: Version) -> PipelineModel:
    """Load the model saved in a store version. Use its `transform` to score later deliveries."""
    return PipelineModel.load(version.report_folder("model"))


def _train_and_predict(
    draft: Draft,
    df: DataFrame,
    id_col: str,
    label_col: str,
    output_col: str,
    is_labelled: Column,
    tokens_sql: str,
) -> None:
    """Train a classifier and write the `model`, `prediction` table and `held_out_accuracy` fact."""
    training = df.filter(is_labelled & ~col("held_out"))
    label_indexer = StringIndexer(inputCol=label_col, outputCol="class_no").fit(
        training
    )
    if label_indexer.labels:
        stages = [
            SQLTransformer(statement=f"SELECT *, {tokens_sql} AS tokens FROM __THIS__"),
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            NaiveBayes(labelCol="class_no", smoothing=_SMOOTHING, probabilityCol=""),
            IndexToString(
                inputCol="prediction", outputCol=output_col, labels=label_indexer.labels
            ),
        ]
        # Limit the partition count, since each task emits one dense vector per class to be merged.
        examples = label_indexer.transform(training).coalesce(
            get_shuffle_task_count(draft.spark)
        )
        model = Pipeline(stages=stages).fit(examples)
        model.save(draft.new_report_folder("model"))
        scored = model.transform(df)
    else:
        scored = df.withColumn(output_col, lit(None).cast("string"))

    draft.write(
        replace={"prediction": scored.select(id_col, label_col, "held_out", output_col)}
    )
    is_correct = (col(label_col) == col(output_col)).cast("int")
    held_out = draft.table("prediction").filter("held_out")
    draft.facts["held_out_accuracy"] = held_out.agg(avg(is_correct)).first()[0]
