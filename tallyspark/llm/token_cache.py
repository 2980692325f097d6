"""The tokens of words that a Python worker met lately, within a bound.

Words repeat; texts do not. Texts are cut, and their words looked up, inside Arrow; only
words not met lately become Python strings and are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text_batches import gather_runs

# Size of the words that a worker remembers, and the longest one that outlives a clearing.
REMEMBERED_BYTES = 6_000_000
LONGEST_KEPT = 200
# Texts looked up and new words encoded at a time; their temporary copies stay small.
TEXT_BYTES = 2_500_000
NEW_WORDS = 25_000


def spaced_words(texts: pa.Array) -> pa.Array:
    """The words of each text between spaces and line feeds."""
    return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


class WordLengths:
    """Numbers of tokens of the words that a worker met lately, and of ``frequent`` words for good."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        frequent: dict[str, int] | None = None,
        cut: Callable[[pa.Array], pa.Array] = spaced_words,
    ):
        frequent = frequent or {}
        self.encode_words, self.cut, self.fixed = encode_words, cut, len(frequent)
        self.words = pa.array([*frequent], pa.string())
        self.lengths = np.array([*frequent.values()], np.int64)
        self.uses = np.zeros(self.fixed, np.int64)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word of all texts in ``lengths``, and each text's offsets in those places."""
        if self.words.nbytes > REMEMBERED_BYTES:
            self._keep_frequent()
        split = self.cut(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        known = pc.index_in(words.dictionary, value_set=self.words)
        missing = words.dictionary.filter(known.is_null())
        places = known.fill_null(-1).to_numpy().copy()
        places[places < 0] = np.arange(len(self.words), len(self.words) + len(missing))
        for start in range(0, len(missing), NEW_WORDS):
            new = missing.slice(start, NEW_WORDS)
            self._add(new, *self.encode_words(new.to_pylist()))
        used = words.indices.to_numpy()
        self.uses[places] += np.bincount(used, minlength=len(places))
        return places[used], split.offsets.to_numpy()

    def _add(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.words = pa.concat_arrays([self.words, words])
        self.lengths = np.append(self.lengths, lengths)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def _keep_frequent(self) -> None:
        kept = self.uses > max(1, np.median(self.uses))
        kept &= pc.binary_length(self.words).to_numpy() <= LONGEST_KEPT
        kept[: self.fixed] = True
        self._keep(kept)

    def _keep(self, kept: np.ndarray) -> None:
        self.words, self.lengths = self.words.filter(pa.array(kept)), self.lengths[kept]
        self.uses = np.zeros(len(self.words), np.int64)


class WordIds(WordLengths):
    """The token ids of the words that a worker met lately, and of ``special`` words of one token for good."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        special: dict[str, int] | None = None,
        cut: Callable[[pa.Array], pa.Array] = spaced_words,
    ):
        special = special or {}
        super().__init__(encode_words, dict.fromkeys(special, 1), cut)
        self.flat = np.array([*special.values()], np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one run, and each text's offsets in it."""
        places, offsets = self.look_up(texts)
        lengths = self.lengths[places]
        ids = self.flat[gather_runs(self._starts()[places], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[offsets]

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def _add(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        super()._add(words, ids, lengths)
        self.flat = np.append(self.flat, ids)

    def _keep(self, kept: np.ndarray) -> None:
        self.flat = self.flat[gather_runs(self._starts()[kept], self.lengths[kept])]
        super()._keep(kept)
