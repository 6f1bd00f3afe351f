"""Dense text features for toxicity classification."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    Words,
    to_numpy_mask,
    find_run_starts,
    from_utf8_bytes,
    to_utf8_bytes,
)

# Common insults and obscenities in English, German, French and Spanish.
SEED_LEXICON = """
    asshole bastard bitch bullshit clown coward creep cretin disgusting dumb dumbass fool freak fuck
    fucker fucking garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic
    prick scum scumbag shit slut stupid trash ugly useless vermin whore worthless
    abschaum arschloch dummkopf scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin imbécile merde ordure salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person words in the same languages.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur dich dir dein deine euch tu toi vous votre tú usted eres
""".split()

# Prefix lengths used for stemming, in characters. The last is long enough to match whole words.
STEM_LENGTHS = (5, 6, 7, 64)

Lexicon = Mapping[int, Mapping[str, float]]
"""Maps each stem length to its toxic stems and their weights from 0 to 1."""

FEATURES = (
    *(
        f"{source}_{measure}"
        for source in ("seed", *(f"stem{length}" for length in STEM_LENGTHS), "any")
        for measure in ("density", "evidence")
    ),
    "second_person_proximity",
    "second_person_rate",
    "capitals_rate",
    "obfuscation_rate",
    "exclamation_rate",
    "punctuation_rate",
)

_SEPARATORS = b',;:?"()[]{}<>|/\\'
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_STRIP_CHARS = ".!'*_-#%&~“”‘’«»¿¡…"
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "._-*")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL|^[15@$]\pL\pL|^(?:\pL[._-]){3}",
        *(3 * letter for letter in ascii_lowercase),
    ]
)


@dataclass(frozen=True)
class PlainWords:
    """Words, with each distinct word's normalised form and a flag for obfuscated spelling."""

    words: Words
    plain: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PlainWords":
        """Split into words, lowercase, and deobfuscate forms like id10t, i.d.i.o.t and idiooot."""
        data, offsets = to_utf8_bytes(texts)
        spaced = np.frombuffer(
            data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8
        )
        words = Words.split(from_utf8_bytes(spaced, offsets), pc.utf8_split_whitespace)
        lowercased = pc.utf8_trim(
            pc.utf8_rtrim(pc.utf8_lower(words.distinct), "$"), _STRIP_CHARS
        )
        is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        deobfuscated = [
            re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TRANSLATION))
            for word in lowercased.filter(is_obfuscated).to_pylist()
        ]
        normalised = pc.replace_with_mask(
            lowercased, is_obfuscated, pa.array(deobfuscated, lowercased.type)
        )
        return cls(words, normalised, to_numpy_mask(is_obfuscated))

    def weights(
        self, terms: Mapping[str, float], length: int = STEM_LENGTHS[-1]
    ) -> np.ndarray:
        """Look up the weight of each distinct word's stem in ``terms``, defaulting to zero."""
        stems = pc.utf8_slice_codeunits(self.plain, 0, length)
        term_indices = pc.index_in(stems, pa.array(list(terms), stems.type)).fill_null(
            len(terms)
        )
        return np.array([*terms.values(), 0.0])[term_indices]

    def stem_counts(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield (document indices, stems, distinct word counts) for each stem length."""
        encoded = self.plain.dictionary_encode()
        vocab_size = max(len(self.plain), 1)
        pairs = np.sort(
            self.words.owners * vocab_size
            + encoded.indices.to_numpy()[self.words.codes]
        )
        doc_indices, codes = np.divmod(pairs[find_run_starts(pairs)], vocab_size)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                encoded.dictionary, 0, length
            ).dictionary_encode()
            pairs, counts = np.unique_counts(
                doc_indices * vocab_size + stems.indices.to_numpy()[codes]
            )
            yield pairs // vocab_size, stems.dictionary.take(pairs % vocab_size).cast(
                pa.string()
            ), counts


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text. Null and empty texts produce all zeros."""
    normalised = PlainWords.of(texts)
    words = normalised.words
    doc_indices = normalised.words.owners
    word_counts = np.maximum(words.lengths, 1)

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((word_values > 0)[words.codes])
        return np.bincount(
            doc_indices[positions], word_values[words.codes[positions]], len(texts)
        )

    weights = [normalised.weights(dict.fromkeys(SEED_LEXICON, 1.0))]
    weights += [
        normalised.weights(lexicon.get(length, {}), length) for length in STEM_LENGTHS
    ]
    weights.append(np.max(weights, axis=0))
    # One incidental match inflates a short text's density, while long texts accumulate many.
    # The "evidence" features smooth the denominator to account for both.
    densities = [
        total / scale
        for total in map(sum_per_doc, weights)
        for scale in (word_counts, word_counts + 100)
    ]
    second_person = normalised.weights(dict.fromkeys(SECOND_PERSON_WORDS, 1.0))
    is_all_caps = to_numpy_mask(pc.utf8_is_upper(words.distinct)) & (
        to_numpy_mask(pc.utf8_length(normalised.plain)) > 1
    )
    exclamations = to_numpy_mask(pc.count_substring(words.distinct, "!"))
    has_punctuation = ~to_numpy_mask(pc.utf8_is_alnum(words.distinct))
    signals = (
        second_person,
        is_all_caps,
        normalised.disguised,
        exclamations,
        has_punctuation,
    )
    proximity = _compute_proximity_scores(
        weights[-1][words.codes], second_person[words.codes], doc_indices, len(texts)
    )
    return np.column_stack(
        [
            *densities,
            proximity,
            *(sum_per_doc(signal) / word_counts for signal in signals),
        ]
    )


def _compute_proximity_scores(
    toxic_weights: np.ndarray,
    second_person: np.ndarray,
    doc_indices: np.ndarray,
    num_docs: int,
) -> np.ndarray:
    """Return each text's maximum of toxic word weight / distance to a second-person word."""
    max_scores = np.zeros(num_docs)
    toxic_positions = np.flatnonzero(toxic_weights)
    pronoun_positions = np.flatnonzero(second_person)
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, toxic_positions)
        for neighbours in (next_indices - 1, next_indices):
            nearest = pronoun_positions.take(neighbours, mode="clip")
            scores = toxic_weights[toxic_positions] / np.maximum(
                np.abs(nearest - toxic_positions), 1
            )
            np.maximum.at(
                max_scores,
                doc_indices[toxic_positions],
                scores * (doc_indices[nearest] == doc_indices[toxic_positions]),
            )
    return max_scores
