"""Vectorized extraction of dense features for toxicity classification."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyshed.llm.batches import Ragged, from_binary, split_words

Lexicon = Mapping[str, float]
"""Maps each term to its toxicity confidence. A term is a stem, or a word with a trailing space."""

STEM_LENGTHS = range(3, 9)
# Each threshold defines a lexicon subset with its own features, and the trees choose among them.
CONFIDENCE_THRESHOLDS = (0.35, 0.5, 0.65, 0.8, 0.92)
PROXIMITY_WINDOW = 5

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself youre u ur du dich dir dein deine euch"
    " tu toi ton ta tes vous votre vos tú tus usted ustedes vosotros"
).split()
# Leetspeak substitutions used to evade word filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!._]+\pL"

FEATURE_NAMES = (
    *(
        f"{metric}_{threshold}"
        for threshold in CONFIDENCE_THRESHOLDS
        for metric in ("hits", "density")
    ),
    *(
        "second_person",
        "aimed_hits",
        "capitals",
        "shouted",
        "punctuation",
        "exclamations",
    ),
    *("obfuscated", "obfuscated_hits", "words"),
)


def normalize_spellings(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words, replace lookalike characters with letters and strip other non-letters."""
    spellings = pc.utf8_lower(vocabulary)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(spellings))
    non_alpha = spellings.filter(is_non_alpha)
    for char, letter in LOOKALIKES.items():
        non_alpha = pc.replace_substring(non_alpha, char, letter)
    return pc.replace_with_mask(
        spellings, is_non_alpha, pc.replace_substring_regex(non_alpha, r"\PL+", "")
    )


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row per text in `FEATURE_NAMES` order, with all zeros for an empty text.

    Counts and rates (per thousand words or bytes) are binned on a coarse log scale. Most are nearly
    always 0, so the trees' quantile-based split candidates would otherwise miss their range.
    """
    vocabulary, words = split_words(texts)
    spellings = normalize_spellings(vocabulary)
    confidence = _lookup_confidence(spellings, lexicon)[words.values]
    is_hit = confidence >= CONFIDENCE_THRESHOLDS[1]

    def to_word_mask(vocab_mask: pa.Array) -> np.ndarray:
        return vocab_mask.to_numpy(zero_copy_only=False)[words.values]

    def count(mask: np.ndarray, items: Ragged = words) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), items.bounds))

    def rate(mask: np.ndarray, items: Ragged = words) -> np.ndarray:
        return 1000 * count(mask, items) / np.maximum(items.lengths, 1)

    text_bytes = from_binary(texts.cast(pa.binary()), "u1")

    def char_rate(chars: str) -> np.ndarray:
        return rate(
            np.isin(np.arange(256), list(chars.encode()))[text_bytes.values], text_bytes
        )

    is_second_person = to_word_mask(
        pc.is_in(spellings, pa.array(SECOND_PERSON_WORDS, spellings.type))
    )
    is_obfuscated = to_word_mask(
        pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(spellings), 1)
    )
    columns = [
        *(
            metric(confidence >= threshold)
            for threshold in CONFIDENCE_THRESHOLDS
            for metric in (count, rate)
        ),
        rate(is_second_person),
        count(is_hit & _is_near_flagged_word(is_second_person, words)),
        char_rate(string.ascii_uppercase),
        rate(to_word_mask(is_all_caps)),
        char_rate(string.punctuation),
        char_rate("!?"),
        rate(is_obfuscated),
        count(is_hit & is_obfuscated),
        words.lengths,
    ]
    return np.ceil(2 * np.log2(1 + np.stack(columns, axis=1)))


def _lookup_confidence(spellings: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the highest lexicon confidence among each word and its stems."""
    terms = pa.array(lexicon, spellings.type)
    confidences = np.array([*lexicon.values(), 0], np.float32)
    terminated = pc.binary_replace_slice(spellings, 2**31, 2**31, " ")
    max_confidence = np.zeros(len(spellings), np.float32)
    for length in (*STEM_LENGTHS, None):
        indices = pc.index_in(pc.utf8_slice_codeunits(terminated, 0, length), terms)
        max_confidence = np.maximum(
            max_confidence, confidences[indices.fill_null(-1).to_numpy()]
        )
    return max_confidence


def _is_near_flagged_word(flags: np.ndarray, words: Ragged) -> np.ndarray:
    """Return a mask of words within `PROXIMITY_WINDOW` of a flagged word in the same text."""
    positions = np.flatnonzero(flags)
    is_near = np.zeros(len(flags), bool)
    next_text = np.searchsorted(words.bounds, positions, "right")
    first = words.bounds[next_text - 1]
    last = words.bounds[next_text] - 1
    for offset in range(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1):
        is_near[np.clip(positions + offset, first, last)] = True
    return is_near
