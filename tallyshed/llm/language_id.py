"""Word-level language identification for code-switched text.

Based on King and Abney, "Labeling the languages of words in mixed-language documents using weakly
supervised methods" (2013). A word's features are its prefixes, suffixes, character n-grams and
membership in each language's lexicon. A linear-chain CRF combines these with the neighboring
labels, and forward-backward gives each word's marginal probabilities. Texts are split on ASCII
whitespace, and each token is lowercased and stripped of non-letter characters.

Training needs only monolingual documents. Runs of their words are spliced into synthetic
code-switched sequences, from which the transition and feature weights are learned together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    row_number,
    size,
)

from tallyshed.llm.batches import (
    Ragged,
    lengths_to_offsets,
    iter_chunks,
    mix_hash,
    concat_ranges,
    find_run_starts,
    split_words,
)
from tallyshed.llm.columns import (
    deterministic_rand,
    pack_row,
    text_or_empty,
    unpack_row,
    words,
)
from tallyshed.llm.crf import LinearChainCRF, SparseFeatures, CRFTrainer
from tallyshed.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_SIZE = 1000
# Training batch shape: mean words per run, runs per sequence, sequences per step.
_RUN_WORDS = 16
_SEQUENCE_RUNS = 3
_STEP_SEQUENCES = 48
# Size budget for an inference chunk: bytes of text times the number of languages.
_CHUNK_CELLS = 16 << 20

_SPAN_FIELDS = ("first_word", "n_words", "lang")
_PREDICTION_SCHEMA = (
    "lang_pred string, score double,"
    " spans array<struct<first_word: bigint, n_words: bigint, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model: its languages, their frequent-word lexicons and a CRF."""

    languages: list[str]
    lexicons: list[list[str]]
    chain: LinearChainCRF

    def label(self, docs_df: DataFrame) -> DataFrame:
        """Annotate every row with `lang_pred`, `score` and its single-language word `spans`.

        The score is the expected fraction of words in the predicted language; ties go to the first
        language by name. A null text or one without letters is labeled `und` with score 0, as is
        every text if the model had no training data. Predictions use only the `text` column.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_languages(texts: pa.Array) -> pa.Array:
            chunk_bytes = _CHUNK_CELLS // max(len(self.languages), 4)
            return pa.concat_arrays(
                [self._label(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
            )

        predictions_df = pack_row(
            docs_df, predict_languages(make_valid_utf8(text_or_empty())).alias("labels")
        )
        return unpack_row(
            predictions_df.select("row", "labels.*"), "lang_pred", "score", "spans"
        )

    def features(self, tokens: pa.Array) -> SparseFeatures:
        """Extract hashed n-gram, hashed affix and lexicon membership features for each token."""
        lengths = pc.utf8_length(tokens).to_numpy()
        code_points = np.frombuffer(
            "".join(tokens.to_pylist()).encode("utf-32-le"), "<u4"
        )
        chars = Ragged(code_points, lengths_to_offsets(lengths))
        item_ids = []
        feature_ids = []
        char_to_token = chars.owners

        def add_features(
            token_indices: np.ndarray, hashes: np.ndarray, feature_type: int
        ) -> None:
            item_ids.append(token_indices.astype(np.int32))
            feature_ids.append(
                (mix_hash(hashes, np.uint64(feature_type)) >> 64 - _HASH_BITS).astype(
                    np.int32
                )
            )

        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = mix_hash(ngram_hashes[:-1], code_points[n - 1 :])
            if n <= _MAX_NGRAM_LENGTH:
                within_token = (
                    char_to_token[: len(ngram_hashes)] == char_to_token[n - 1 :]
                )
                add_features(
                    char_to_token[n - 1 :][within_token],
                    ngram_hashes[within_token],
                    feature_type=1,
                )
            eligible_tokens = np.flatnonzero(lengths >= n)
            add_features(
                eligible_tokens,
                ngram_hashes[chars.bounds[eligible_tokens]],
                feature_type=2,
            )
            add_features(
                eligible_tokens,
                ngram_hashes[chars.bounds[eligible_tokens + 1] - n],
                feature_type=3,
            )
        for lang_index, lexicon in enumerate(self.lexicons):
            matches = np.flatnonzero(pc.is_in(tokens, pa.array(lexicon, tokens.type)))
            item_ids.append(matches.astype(np.int32))
            feature_ids.append(
                np.full(len(matches), (1 << _HASH_BITS) + lang_index, np.int32)
            )
        return SparseFeatures(
            np.concatenate(item_ids), np.concatenate(feature_ids), len(tokens)
        )

    def _label(self, texts: pa.Array) -> pa.Array:
        vocabulary, sequences = _extract_alphabetic_words(texts)
        potentials = self.chain.potentials(self.features(vocabulary))
        marginals = self.chain.marginals(
            potentials, sequences.values, sequences.lengths
        )[0]
        doc_indices = sequences.owners
        lang_names = pa.array([*self.languages, UNDETERMINED])

        expected_counts = np.stack(
            [np.bincount(doc_indices, probs, len(texts)) for probs in marginals.T]
        )
        is_known = (sequences.lengths > 0) & (self.languages != [UNDETERMINED])
        doc_labels = np.where(
            is_known, expected_counts.argmax(axis=0), len(self.languages)
        )
        scores = is_known * np.minimum(
            expected_counts.max(axis=0) / np.maximum(sequences.lengths, 1), 1
        )

        token_labels = marginals.argmax(axis=1)
        span_starts = find_run_starts(doc_indices, token_labels)
        span_columns = [
            span_starts - sequences.bounds[doc_indices[span_starts]],
            np.diff(span_starts, append=len(token_labels)),
            lang_names.take(token_labels[span_starts]),
        ]
        spans_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(span_starts, sequences.bounds),
            pa.StructArray.from_arrays(span_columns, _SPAN_FIELDS),
        )
        columns = [lang_names.take(doc_labels), scores, spans_by_doc]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def fit(
    docs_df: DataFrame,
    sample_documents: int = 4000,
    sample_words: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring documents without a language.

    The model is fitted on a bounded sample of at most `sample_documents` distinct texts, balanced
    across languages. Each is an excerpt of up to `sample_words` words from a seeded random offset.
    """
    sample_df = _sample_training_docs(docs_df, sample_documents, sample_words, seed)
    excerpts = sample_df.orderBy("lang", "text").toArrow()
    vocabulary, sequences = _extract_alphabetic_words(excerpts["text"].combine_chunks())
    nonempty_indices = np.flatnonzero(sequences.lengths)
    languages, labels = np.unique(
        excerpts["lang"].to_numpy()[nonempty_indices], return_inverse=True
    )
    languages = languages.tolist() or [UNDETERMINED]

    crf = LinearChainCRF(len(languages), (1 << _HASH_BITS) + len(languages))
    lexicons = _build_lexicons(sample_df)
    model = LanguageModel(
        languages, [lexicons.get(lang, []) for lang in languages], crf
    )
    if len(languages) > 1:
        trainer = CRFTrainer(crf)
        for token_ids, *labels_and_lengths in _generate_spliced_batches(
            sequences.take(nonempty_indices), labels, seed
        ):
            trainer.step(
                model.features(vocabulary.take(token_ids)), *labels_and_lengths
            )
    return model


def _extract_alphabetic_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    vocabulary, token_ids = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"\PL+", ""
    ).dictionary_encode()
    normalized_ids = Ragged(
        normalized.indices.to_numpy()[token_ids.values], token_ids.bounds
    )
    return normalized.dictionary, normalized_ids.where(
        normalized_ids.values != normalized.dictionary.index("").as_py()
    )


def _sample_training_docs(
    docs_df: DataFrame, max_docs: int, max_words: int, seed: int
) -> DataFrame:
    text = make_valid_utf8("text").alias("text")
    labeled_df = docs_df.select(col("lang").cast("string"), text).dropna()
    lang_counts_df = (
        docs_df.groupBy(col("lang").cast("string").alias("lang")).count().dropna()
    )
    lang_counts_df = materialize(lang_counts_df, "languages")
    if lang_counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    # Stratify the sample: about k documents of each language get a rank below k.
    sample_rank = deterministic_rand(seed, "text") / 2.0**63 * col("count")
    excerpt_start = (
        deterministic_rand(seed + 1, "text")
        % greatest(size("words") - max_words + 1, lit(1))
        + 1
    )
    excerpt = F.filter(
        F.slice("words", excerpt_start.cast("int"), max_words),
        lambda w: length(w) <= 1000,
    )
    sample_df = (
        labeled_df.join(broadcast(lang_counts_df), "lang")
        .withColumn("turn", sample_rank)
        .filter(col("turn") <= max_docs)
        .withColumn("words", words(col("text")))
        .select("turn", "lang", array_join(excerpt, " ").alias("text"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_docs)
    )
    return materialize(sample_df, "language-sample")


def _build_lexicons(sample_df: DataFrame) -> dict[str, list[str]]:
    """Return each language's top words by document frequency, excluding those in only one text."""
    normalized_text = regexp_replace(lower("text"), r"[^\p{L} ]+", "")
    words_df = sample_df.select(
        "lang", explode(array_distinct(words(normalized_text))).alias("word")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    counts_df = words_df.groupBy("lang", "word").count().filter(col("count") > 1)
    top_words_df = counts_df.withColumn("rank", rank).filter(
        col("rank") <= _LEXICON_SIZE
    )
    return dict(top_words_df.groupBy("lang").agg(collect_list("word")).collect())


def _generate_spliced_batches(
    sequences: Ragged, labels: np.ndarray, seed: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (token ids, labels, sequence lengths) for about one epoch, and at least 60 batches."""
    rng = np.random.default_rng(seed)
    runs_per_batch = _SEQUENCE_RUNS * _STEP_SEQUENCES
    sample_weights = 1 / np.bincount(labels)[labels]
    for _ in range(max(60, len(sequences.values) // (runs_per_batch * _RUN_WORDS))):
        doc_indices = rng.choice(
            len(sequences), runs_per_batch, p=sample_weights / sample_weights.sum()
        )
        lengths = np.minimum(
            rng.geometric(1 / _RUN_WORDS, runs_per_batch),
            sequences.lengths[doc_indices],
        )
        starts = sequences.bounds[doc_indices] + rng.integers(
            sequences.lengths[doc_indices] - lengths + 1
        )
        yield (
            sequences.values[concat_ranges(starts, lengths)],
            np.repeat(labels[doc_indices], lengths),
            lengths.reshape(-1, _SEQUENCE_RUNS).sum(axis=1),
        )
