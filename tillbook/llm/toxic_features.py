"""Feature extraction for the toxicity model: dense features computed over all words of a text."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import slice_by_budget, flatten_to_bytes, split_words

# Common English insults and profanity. Terms in the corpus's own languages are learned from labels.
INSULTS = tuple(
    """asshole bastard bitch bullshit coward crap cretin degenerate disgusting dumb dumbass filth
    fool freak fuck fucking idiot idiotic idiots imbecile jerk liar loser losers moron morons
    pathetic scum scumbag shit stupid trash ugly useless vile worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = tuple(
    """you your yours yourself you're u ur du dich dir dein deine euch tu te toi vous votre tú
    usted ustedes vosotros""".split()
)

STEM_CHARACTERS = 5
# Tiers are cumulative: a learned term counts in every tier at or below its weight.
WEIGHT_TIERS = (0.2, 0.4, 0.6, 0.8)
FEATURES = (
    "insult_density",
    *(
        f"{kind}_{name}"
        for kind in ("word", "stem")
        for name in ("peak", "density", *WEIGHT_TIERS)
    ),
    "second_person_density",
    "second_person_nearness",
    "aimed_density",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_term_density",
    "log_words",
)

_TEXT_BYTES_AT_ONCE, _AIMED_WITHIN = 2**22, 5
_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_BYTE_CLASS_MASKS = [
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_uppercase, string.punctuation, "!?")
]
_OUTER_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»‘’“”„…"
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_FILLER = np.isin(np.arange(256), list(b".-_*"))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    For each token, `texts` holds its text index and `numbers` its index into the distinct
    `spellings`. `plain` holds each spelling's normalized form: lowercased, stripped of outer
    punctuation and deobfuscated.
    """

    texts: np.ndarray
    numbers: np.ndarray
    spellings: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray

    def terms(self) -> tuple[pa.Array, pa.Array]:
        """Return each spelling's lookup keys: its normalized form and its space-padded stem."""
        stems = pc.utf8_slice_codeunits(self.plain, 0, STEM_CHARACTERS)
        return self.plain, pc.utf8_rpad(stems, STEM_CHARACTERS + 1)


class Lexicon(NamedTuple):
    """Predefined `insults` and learned `terms`, with one `weights` column per view of the labels.

    The last row of `weights` is zero and is used for out-of-vocabulary terms.
    """

    insults: Sequence[str]
    terms: pa.Array
    weights: np.ndarray


def tokenize_in_batches(texts: pa.Array) -> Iterator[tuple[slice, TokenizedTexts]]:
    """Tokenize valid UTF-8 `texts` in batches of a few megabytes, without splitting any text."""
    for rows in slice_by_budget(
        np.diff(flatten_to_bytes(texts)[1]), _TEXT_BYTES_AT_ONCE
    ):
        data, offsets = flatten_to_bytes(texts[rows])
        in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
        text_indices, _, words = split_words(data, offsets, in_word)
        spellings = words.dictionary.cast(pa.large_string())
        trimmed = pc.utf8_lower(pc.utf8_trim(spellings, _OUTER_PUNCTUATION))
        normalized = pc.if_else(
            pc.utf8_is_lower(trimmed), _deobfuscate(trimmed), trimmed
        )
        is_obfuscated = np.asarray(pc.not_equal(normalized, trimmed))
        token_ids = np.asarray(words.indices, np.intp)
        yield rows, TokenizedTexts(
            text_indices, token_ids, spellings, normalized, is_obfuscated
        )


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> np.ndarray:
    """Compute one row of `FEATURES` per text. `views` selects each text's lexicon weight column."""
    features = np.zeros((len(texts), len(FEATURES)), np.float32)
    for rows, tokens in tokenize_in_batches(texts):
        features[rows] = np.column_stack(
            list(_iter_feature_columns(tokens, lexicon, views[rows]))
        )
    return features


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Normalize obfuscated spellings such as `1d!ot`, `i.d.i.o.t` and `idiooot` to `idiot`."""
    data, offsets = flatten_to_bytes(words)
    data = _LEETSPEAK_TABLE[data]
    is_repeat = np.zeros(len(data) + 2, bool)
    is_repeat[2:-1] = (data[1:] == data[:-1]) & (data[1:] < 128)
    is_repeat[offsets + 1] = False
    keep_mask = ~(is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:]) | _IS_FILLER[data])
    buffers = map(
        pa.py_buffer, (np.append(0, np.cumsum(keep_mask))[offsets], data[keep_mask])
    )
    return pa.LargeStringArray.from_buffers(len(words), *buffers)


def _iter_feature_columns(
    tokens: TokenizedTexts, lexicon: Lexicon, views: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per feature, in `FEATURES` order, with a value for each text."""
    token_counts = np.bincount(tokens.texts, minlength=len(views))

    def density(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(tokens.texts[positions], weights, len(views)) / np.maximum(
            token_counts, 1
        )

    def max_weight(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(views))
        np.maximum.at(maxima, tokens.texts[positions], weights)
        return maxima

    def find_positions(spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(spelling_mask)[tokens.numbers])

    def find_terms(terms: Sequence[str]) -> np.ndarray:
        return find_positions(
            pc.is_in(tokens.plain, pa.array(terms, pa.large_string()))
        )

    offensive_positions = find_terms(lexicon.insults)
    yield density(offensive_positions)
    for terms in tokens.terms():
        term_ids = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
        positions = find_positions(term_ids >= 0)
        weights = lexicon.weights[
            term_ids[tokens.numbers[positions]], views[tokens.texts[positions]]
        ]
        offensive_positions = np.union1d(
            offensive_positions, positions[weights >= WEIGHT_TIERS[-2]]
        )
        yield from (max_weight(positions, weights), density(positions, weights))
        yield from (density(positions[weights >= tier]) for tier in WEIGHT_TIERS)

    pronoun_positions = find_terms(SECOND_PERSON_PRONOUNS)
    distances = _nearest_distances(offensive_positions, pronoun_positions, tokens.texts)
    yield from (
        density(pronoun_positions),
        max_weight(offensive_positions, 1 / (1 + distances)),
    )
    yield density(offensive_positions[distances <= _AIMED_WITHIN])

    capital_rate, punctuation_rate, exclamation_rate = _byte_class_rates(
        tokens, len(views)
    )
    is_long = pc.greater(pc.utf8_length(tokens.plain), 2)
    all_caps_positions = find_positions(
        pc.and_(pc.utf8_is_upper(tokens.spellings), is_long)
    )
    yield from (
        capital_rate,
        density(all_caps_positions),
        punctuation_rate,
        exclamation_rate,
    )
    yield density(find_positions(tokens.is_disguised))
    yield density(
        offensive_positions[tokens.is_disguised[tokens.numbers[offensive_positions]]]
    )
    yield np.log1p(token_counts)


def _nearest_distances(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or infinity."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    neighbours = targets.take(
        np.searchsorted(targets, positions) - np.array([[0], [1]]), mode="clip"
    )
    return np.where(
        text_indices[neighbours] == text_indices[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def _byte_class_rates(tokens: TokenizedTexts, num_texts: int) -> Iterator[np.ndarray]:
    """Yield the fractions of each text's token bytes that are uppercase, punctuation and `!?`."""
    data, offsets = flatten_to_bytes(tokens.spellings)

    def sum_per_text(prefix_sums: np.ndarray) -> np.ndarray:
        return np.bincount(
            tokens.texts, np.diff(prefix_sums).astype(float)[tokens.numbers], num_texts
        )

    total_bytes = np.maximum(sum_per_text(offsets), 1)
    for class_mask in _BYTE_CLASS_MASKS:
        yield sum_per_text(
            np.append(0, np.cumsum(class_mask[data]))[offsets]
        ) / total_bytes
