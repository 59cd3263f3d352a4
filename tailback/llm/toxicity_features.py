"""Dense features for toxicity classification.

The features cover lexicon match density, the proximity of offensive words to second-person pronouns, and the
rates of capitals, punctuation and obfuscation. One lexicon is a short built-in list. The word and stem
lexicons are learned from the labels, which makes the model language-independent.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tailback.llm.arrays import HashIndex
from tailback.llm.lexicon import Lexicon, HashedTerms
from tailback.llm.words import Words, fold_case, to_space_terminated_bytes

# Common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch crap dumb fool fuck fucking hate idiot jerk loser moron shit stupid ugly
    arschloch depp dumm dummkopf scheiße schlampe trottel wichser
    abruti connard connasse crétin imbécile merde putain salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta tonto
"""
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON_PRONOUNS = """
    u ur you your yours yourself yourselves
    dein deine dich dir du euch euer eure
    ta te tes toi ton tu vos votre vous
    os ti tú tus usted ustedes vosotros
"""

_LEXICON_NAMES = ("insult", "word", "sure_word", "stem", "sure_stem")
FEATURE_NAMES = (
    "log_words",
    *(
        f"{lexicon}_{measure}"
        for lexicon in _LEXICON_NAMES
        for measure in ("density", "hits")
    ),
    "strongest_word",
    "second_strongest_word",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "stretch_rate",
)

# Byte translation table from leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(
    bytes.maketrans(b"013457@$!*", b"oieastasiu"), np.uint8
)


class TokenizedTexts:
    """A batch of texts, tokenized into ``terms`` after case folding and leetspeak normalization."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = to_space_terminated_bytes(fold_case(texts))
        is_letter = data - ord("a") < 26
        between_letters = 1 + np.flatnonzero(
            is_letter[:-2] & is_letter[2:] & (data[1:-1] - ord("!") < 32)
        )
        leet_positions = between_letters[
            _LEETSPEAK_TABLE[data[between_letters]] != data[between_letters]
        ]
        repeat_positions = np.flatnonzero(
            is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        )
        normalized = data.copy()
        normalized[leet_positions] = _LEETSPEAK_TABLE[data[leet_positions]]

        self._words = Words.alphanumeric(normalized, byte_offsets)
        self._sizes = self._words.counts + 1
        self.terms = HashedTerms.of(self._words)
        self._insults = _build_word_index(INSULTS).matches(self.terms.whole)[0]
        self._pronouns = _build_word_index(SECOND_PERSON_PRONOUNS).matches(
            self.terms.whole
        )[0]
        obfuscation_rates = [
            np.diff(np.searchsorted(pos, byte_offsets)) / self._sizes
            for pos in (leet_positions, repeat_positions)
        ]
        self._style = [*_compute_character_rates(texts), *obfuscation_rates]

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return the feature matrix, with one row per text and columns in ``FEATURE_NAMES`` order."""
        word_hits = lexicon.hits(self.terms.whole)
        stem_hits = lexicon.hits(self.terms.stems)
        stem_word_indices = self.terms.stemmed[stem_hits.positions]
        totals = [
            self._per_text(self._insults),
            self._per_text(word_hits.positions, word_hits.weights),
            self._per_text(word_hits.positions[word_hits.sure]),
            self._per_text(stem_word_indices, stem_hits.weights),
            self._per_text(np.unique(stem_word_indices[stem_hits.sure])),
        ]
        return np.column_stack(
            [
                np.log(self._sizes),
                *(
                    measure
                    for total in totals
                    for measure in (total / self._sizes, total)
                ),
                *self._two_strongest(
                    np.append(word_hits.positions, stem_word_indices),
                    np.append(word_hits.weights, stem_hits.weights),
                ),
                self._per_text(self._pronouns) / self._sizes,
                self._proximity(
                    np.union1d(self._insults, word_hits.positions[word_hits.sure])
                ),
                *self._style,
            ]
        )

    def _per_text(
        self, words: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self._words.owners[words], weights, len(self._sizes))

    def _two_strongest(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the top two word weights per text, where a word's weight is the maximum over its terms."""
        words, inverse = np.unique(words, return_inverse=True)
        max_weights = np.zeros(len(words))
        np.maximum.at(max_weights, inverse, weights)
        text_indices = self._words.owners[words]
        max_weights = max_weights[np.lexsort([-max_weights, text_indices])]
        rank = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        top_weights = np.zeros((2, len(self._sizes)))
        top_weights[rank[rank < 2], text_indices[rank < 2]] = max_weights[rank < 2]
        return top_weights

    def _proximity(self, offensive_words: np.ndarray) -> np.ndarray:
        """Return, per text, 1 / the minimum distance between an offensive word and a second-person pronoun, or 0."""
        max_proximity = np.zeros(len(self._sizes))
        text_indices = self._words.owners
        next_pronoun = np.searchsorted(self._pronouns, offensive_words)
        for neighbour in (
            (next_pronoun - 1, next_pronoun) if len(self._pronouns) else ()
        ):
            pronouns = self._pronouns.take(neighbour, mode="clip")
            proximity = (
                text_indices[pronouns] == text_indices[offensive_words]
            ) / np.maximum(np.abs(pronouns - offensive_words), 1)
            np.maximum.at(max_proximity, text_indices[offensive_words], proximity)
        return max_proximity


def _compute_character_rates(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's per-byte rates of Latin capitals, exclamation and question marks, and all punctuation."""
    data, byte_offsets = to_space_terminated_bytes(texts)
    is_capital = data - ord("A") < 26
    is_capital[1:] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    is_exclamation_or_question = (data == ord("!")) | (data == ord("?"))
    is_punctuation = (
        (data - ord("!") < 94)
        & ((data | 0x20) - ord("a") >= 26)
        & (data - ord("0") >= 10)
    )
    match_positions = map(
        np.flatnonzero, (is_capital, is_exclamation_or_question, is_punctuation)
    )
    return [
        np.diff(np.searchsorted(pos, byte_offsets)) / np.diff(byte_offsets)
        for pos in match_positions
    ]


@cache
def _build_word_index(words: str) -> HashIndex:
    return HashIndex(
        np.unique(Words.between_spaces(fold_case(pa.array([words]))).hashes())
    )
