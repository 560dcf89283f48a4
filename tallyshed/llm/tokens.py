"""Turning batches of texts into token ids inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyshed.llm.batches import Ragged, split_words

REMEMBERED_BYTES = 64 << 20
_TEXTS_PER_CALL = 256
_SPACED_PROBE = " It's  1 2,\t. e ́x\r\n\nnew york\v-\f- "


class TokenEncoder:
    """A tokenizer that adds no special tokens, and neither pads nor truncates.

    If it drops white space, a text's ids are those of its words one after the other. Each distinct
    word is then encoded once and remembered, which is several times faster and gives the same ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words, self._ids = pa.array([], pa.string()), self._encode_each(
            pa.array([])
        )
        whole, apart = map(pa.array, ([_SPACED_PROBE], _SPACED_PROBE.split()))
        self._by_word = (
            self._encode_each(whole).flatten() == self._encode_each(apart).flatten()
        )
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text."""
        if not self._by_word:
            return Ragged.from_arrow(self._encode_each(texts))
        vocabulary, words = split_words(texts)
        spelled = Ragged.from_arrow(
            self._recall(vocabulary.cast(pa.string())).take(words.values)
        )
        return Ragged(spelled.values, spelled.bounds[words.bounds])

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        # The batch's words are fewer than the remembered ones, so they are the side to hash.
        wanted = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        known = np.flatnonzero(wanted >= 0)
        places = np.full(len(vocabulary), -1)
        places[wanted[known]] = known
        new = vocabulary.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, self._encode_each(new)])
        # Frequent words come early, so a full memory keeps what it has.
        if self._words.nbytes + new.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new]), ids
        return ids.take(places)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.uint32())
        parts = [pa.array([], kind)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], kind))
        return pa.concat_arrays(parts)
