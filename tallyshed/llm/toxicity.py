"""Score texts for toxicity with gradient-boosted trees and isotonic calibration.

The lexicon holds the words and stems that occur mostly in toxic texts. It is learned from the data,
so it works for any language with labels. The features are the density of lexicon terms, their
proximity to second-person pronouns, and rates of capitalization, punctuation and obfuscation.

Scoring a text with a lexicon trained on it leaks the label and inflates the score. The sample is
therefore split into folds, and each fold's features use a lexicon learned from the other folds.
Most folds train the trees, and the rest calibrate their output to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    desc,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    size,
    sqrt,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshed.llm.batches import iter_chunks, find_run_starts, split_words
from tallyshed.llm.columns import (
    deterministic_rand,
    pack_row,
    text_or_empty,
    unpack_row,
)
from tallyshed.llm.toxicity_features import (
    CONFIDENCE_THRESHOLDS,
    FEATURE_NAMES,
    STEM_LENGTHS,
    Lexicon,
    dense_features,
    normalize_spellings,
)
from tallyshed.operators.projection import with_pushdown_barrier
from tallyshed.workspace import materialize

THRESHOLD = 0.3

_FOLDS, _CALIBRATION_FOLDS = 10, 3
_MAX_TERM_LENGTH = 40
# A term's confidence is the Wilson (1927) lower bound on its toxic rate, at this z-score.
_Z_SCORE = 2.5
_TRAINING_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated trees. Predicts the prior unless trained on both classes."""

    lexicon: Lexicon
    trees: PipelineModel | None
    prior: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a `score` from 0 to 1 and `predicted`, which is 1 if score >= threshold, else 0.

        Only the text column is used. Null and empty texts are scored like any other.
        """
        predicted = (col("score") >= threshold).cast("int")
        return unpack_row(
            self._scored(docs).withColumn("predicted", predicted), "score", "predicted"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        scored = with_pushdown_barrier(self._scored(docs), "score", col("score"))
        return unpack_row(scored.filter(col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return pack_row(docs, lit(self.prior).alias("score"))
        features = _extract_features([self.lexicon], lit(0))
        return self.trees.transform(pack_row(docs, features)).select("row", "score")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_lexicon_terms: int = 20_000,
    trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on `labels` of (doc_id, toxic), using a seeded sample of at most `sample_rows` ids.

    Labels that are null, or whose id is null or matches no document, are ignored. An id is toxic if
    any of its labels is. If it has several texts, the last in code point order is used. Duplicate
    texts count once, and are labeled toxic if at least half of the duplicates are.

    Args:
        max_lexicon_terms: maximum lexicon size. The highest-confidence terms are kept.
    """
    sample = _sample_training_docs(docs, labels, sample_rows, seed)
    is_calibration = col("fold") < _CALIBRATION_FOLDS
    counts = sample.groupBy("label", is_calibration).count().collect()
    num_rows = sum(count for _, _, count in counts)
    prior = sum(label * count for label, _, count in counts) / max(num_rows, 1)
    if prior in (0, 1):
        return ToxicityModel({}, None, prior)

    *fold_lexicons, lexicon = _build_fold_lexicons(sample, max_lexicon_terms)
    features = _extract_features(fold_lexicons, col("fold"))
    examples = sample.select(xxhash64("text").alias("order"), "label", "fold", features)
    # Partition and sort deterministically so the same labels produce the same trees.
    examples = examples.repartition(1 + num_rows // _TRAINING_ROWS_PER_TASK, "order")
    examples = materialize(examples.sortWithinPartitions("order"), "toxicity-examples")
    # If either split would be missing a class, train and calibrate on the full sample.
    split_filters = (
        (~is_calibration, is_calibration) if len(counts) == 4 else (lit(True),) * 2
    )
    training_set, calibration_set = map(examples.filter, split_filters)
    gbt = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.2, maxBins=64, seed=seed)
    gbt = gbt.setMinInstancesPerNode(min(10, 1 + num_rows // 100)).fit(training_set)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    calibrator = isotonic.fit(gbt.transform(calibration_set))
    return ToxicityModel(lexicon, PipelineModel([gbt, calibrator]), prior)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("label")
    )
    valid_labels = doc_labels.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        valid_labels.orderBy(deterministic_rand(seed, "doc_id")).limit(max_rows),
        "toxicity-labels",
    )
    sample = (
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.round(avg(col("label").cast("int"))).cast("int").alias("label"))
        .withColumn("fold", pmod(F.hash("text"), lit(_FOLDS)))
    )
    return materialize(sample, "toxicity-sample")


def _extract_features(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Build the feature vector for `text`, using the lexicon at each row's `lexicon_index`."""

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURE_NAMES)))
        for index in lexicon_indices.unique().to_pylist():
            rows = np.flatnonzero(lexicon_indices.to_numpy() == index)
            selected_texts = texts if len(rows) == len(texts) else texts.take(rows)
            for chunk in iter_chunks(selected_texts):
                matrix[rows[chunk]] = dense_features(
                    selected_texts[chunk], lexicons[index]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES), matrix.ravel()
        )

    return array_to_vector(
        compute_features(make_valid_utf8(text_or_empty()), lexicon_index)
    ).alias("features")


def _explode_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (fold, label, word), with one row per distinct word in each text."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            vocabulary, words = split_words(batch["text"][chunk])
            normalized = normalize_spellings(vocabulary).dictionary_encode()
            codes = normalized.indices.to_numpy()[words.values]
            doc_word_keys = np.sort(words.owners.astype(np.int64) << 32 | codes)
            doc_word_keys = doc_word_keys[find_run_starts(doc_word_keys)]
            rows = batch[chunk].select(["fold", "label"]).take(doc_word_keys >> 32)
            yield rows.append_column(
                "word", normalized.dictionary.take(doc_word_keys & 0xFFFFFFFF)
            )


def _build_fold_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds."""
    occurrences = sample.mapInArrow(
        _explode_distinct_words, "fold int, label int, word string"
    )
    terminated = concat("word", lit(" "))
    terms = array_distinct(
        array(terminated, *(substring(terminated, 1, n) for n in STEM_LENGTHS))
    )
    term_counts = (
        occurrences.filter(length("word").between(1, _MAX_TERM_LENGTH))
        .groupBy("word", "fold")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
        .withColumn("term", explode(terms))
        .groupBy("term")
        .agg(*(_sum_by_fold(name) for name in ("toxic", "uses")))
        # A term that is toxic in only one fold may come from a single text.
        .filter(size(array_remove("toxic", 0)) > 1)
        .withColumn("fold", explode(lit(list(range(_FOLDS + 1)))))
    )
    confidence = _wilson_lower_bound(
        _sum_out_of_fold("toxic"), _sum_out_of_fold("uses")
    )
    rank = row_number().over(
        Window.partitionBy("fold").orderBy(desc("confidence"), "term")
    )
    top_terms = (
        with_pushdown_barrier(term_counts, "confidence", confidence)
        .filter(col("confidence") >= CONFIDENCE_THRESHOLDS[0])
        .withColumn("rank", rank)
        .filter(col("rank") <= max_terms)
    )
    lexicons = [{} for _ in range(_FOLDS + 1)]
    for fold, term, term_confidence in top_terms.select(
        "fold", "term", "confidence"
    ).collect():
        lexicons[fold][term] = term_confidence
    return lexicons


def _sum_by_fold(name: str) -> Column:
    sums = (
        F.sum(when(col("fold") == n, col(name)).otherwise(0)) for n in range(_FOLDS)
    )
    return array(*sums).alias(name)


def _sum_out_of_fold(name: str) -> Column:
    return sum(col(name)[fold] for fold in range(_FOLDS)) - zeroifnull(
        get(name, "fold")
    )


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    z_squared = _Z_SCORE**2
    adjusted_stddev = sqrt(
        try_divide(positives * (total - positives), total) + z_squared / 4
    )
    return (positives + z_squared / 2 - _Z_SCORE * adjusted_stddev) / (
        total + z_squared
    )
