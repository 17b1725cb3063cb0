"""Dense document-level features for toxicity classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import lookup_sorted, run_starts
from rowferry.llm.words import EncodedWords, hash_strings

# Common insults in English, German, French and Spanish. Corpus-specific terms are learned from the labels.
INSULTS = """
    idiot idiots idiotic moron morons stupid dumb imbecile loser losers scum trash garbage filth pathetic worthless
    disgusting clown jerk bastard bitch asshole fuck fucking shit
    dummkopf trottel vollidiot arschloch abschaum versager
    crétin imbécile connard abruti ordure salaud
    idiota estúpido imbécil basura escoria gilipollas
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself youre u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted ustedes
""".split()
# Leetspeak characters and the letters they replace in obfuscated words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
    "7": "t",
}

# A lexicon stores whole words plus stems of these lengths, to cover unseen inflections and compounds.
STEM_LENGTHS = (3, 5, 7)
PROXIMITY_WINDOW = 4
STRONG_WEIGHT = 1.5


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their toxicity weights."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, defaulting to 0 for unknown terms."""
        return np.append(self.weights, 0.0)[lookup_sorted(self.terms, terms)]


@dataclass(frozen=True)
class TokenizedTexts:
    """The raw and normalised words of a batch of texts.

    Attributes:
        written: The raw words.
        plain: The same words lowercased, with leetspeak decoded, punctuation removed and elongated vowels collapsed.
        disguised: Whether each distinct raw word is obfuscated with digits or symbols.
    """

    written: EncodedWords
    plain: EncodedWords
    disguised: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize and normalise texts."""
        raw = EncodedWords.of(texts)
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(raw.distinct), r"^[^\pL\pN@$]+|[^\pL\pN]+$", ""
        )
        is_obfuscated = pc.match_substring_regex(
            cleaned, r"\pL[\d@$!*._]+\pL|^[\d@$]\pL{3}"
        )
        for symbol, letter in LEET_SUBSTITUTIONS.items():
            cleaned = pc.replace_substring(cleaned, symbol, letter)
        cleaned = pc.replace_substring_regex(
            cleaned, r"\PL+|(a)aa+|(e)ee+|(i)ii+|(o)oo+|(u)uu+", r"\1\2\3\4\5"
        )
        encoded = cleaned.dictionary_encode()
        normalized = EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[raw.indexes], raw.counts
        )
        return cls(raw, normalized, is_obfuscated)

    def terms(self) -> list[np.ndarray]:
        """Return the hashes of the distinct normalised words, followed by their stem hashes for each stem length."""
        stems = (
            pc.utf8_slice_codeunits(self.plain.distinct, 0, length).dictionary_encode()
            for length in STEM_LENGTHS
        )
        stem_hashes = [
            hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems
        ]
        return [
            hash_strings(self.plain.distinct),
            *(hashes ^ length for hashes, length in zip(stem_hashes, STEM_LENGTHS)),
        ]

    def features(self, lexicons: list[Lexicon], lexicon_ids: np.ndarray) -> np.ndarray:
        """Compute one feature row per text, using the lexicon selected by `lexicon_ids`. Empty texts yield zeros."""
        normalized, raw = self.plain, self.written
        n_words = np.maximum(normalized.counts, 1)
        word_lexicon_ids = lexicon_ids[normalized.owners]
        columns = []
        is_abusive = _in_word_list(normalized, INSULTS)
        columns += [
            normalized.total(is_abusive),
            normalized.total(is_abusive) / n_words,
        ]
        exact_weights, *stem_weights = (
            np.array([lexicon.weigh(terms) for lexicon in lexicons])
            for terms in self.terms()
        )
        for weights in (exact_weights, np.maximum.reduce(stem_weights)):
            word_weights = weights[word_lexicon_ids, normalized.indexes]
            columns += _lexicon_features(normalized, word_weights)
            is_abusive |= word_weights >= STRONG_WEIGHT
        is_second_person = _in_word_list(normalized, SECOND_PERSON)
        n_chars = np.maximum(raw.tally(pc.utf8_length(raw.distinct)), 1)
        columns += [
            normalized.total(
                is_abusive & _is_near_marked(is_second_person, normalized.owners)
            ),
            normalized.total(is_second_person) / n_words,
            raw.tally(pc.count_substring_regex(raw.distinct, r"\p{Lu}")) / n_chars,
            raw.tally(pc.count_substring_regex(raw.distinct, r"[!?]")) / n_words,
            raw.tally(pc.count_substring_regex(raw.distinct, r"[\pP\pS]")) / n_chars,
            raw.tally(self.disguised) / n_words,
            normalized.total(is_abusive & np.asarray(self.disguised)[raw.indexes]),
            np.log(n_words),
        ]
        return np.column_stack(columns)


def _in_word_list(words: EncodedWords, word_list: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words.distinct, pa.array(word_list)))[words.indexes]


def _lexicon_features(
    words: EncodedWords, word_weights: np.ndarray
) -> list[np.ndarray]:
    """Return each text's total weight, weight density, max weight and strong match count. Repeated words count once."""
    n_texts = len(words.counts)
    hits = np.flatnonzero(word_weights)
    keys = words.owners[hits].astype(np.int64) << 32 | words.indexes[hits]
    order = np.argsort(keys)
    hits = hits[order[run_starts(keys[order])]]
    text_ids = words.owners[hits]
    weights = word_weights[hits]
    total_weight = np.bincount(text_ids, weights, n_texts)
    max_weight = np.zeros(n_texts)
    np.maximum.at(max_weight, text_ids, weights)
    n_strong = np.bincount(text_ids[weights >= STRONG_WEIGHT], minlength=n_texts)
    return [
        total_weight,
        total_weight / np.maximum(words.counts, 1),
        max_weight,
        n_strong,
    ]


def _is_near_marked(is_marked: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words within `PROXIMITY_WINDOW` positions of a marked word in the same text."""
    is_near = np.zeros(len(is_marked), bool)
    positions = np.flatnonzero(is_marked)
    for offset in range(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1):
        neighbors = np.clip(positions + offset, 0, len(is_marked) - 1)
        is_near[neighbors[text_ids[neighbors] == text_ids[positions]]] = True
    return is_near
