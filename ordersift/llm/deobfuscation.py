"""Decode leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each potentially obfuscated span is converted to a lattice that lists, for each run of identical
characters, the candidate decodings and their channel costs. The Viterbi algorithm finds the
lowest-cost path under those costs and a character language model. All costs are in nats.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import groupby

NGRAM_ORDER = 5

# The letters that each digit or symbol can represent in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"

SUBSTITUTION_COST = 1.0
REPETITION_COST = 2.0
SPACING_COST = 0.7
SIGN_COST = 7.0
_BACKOFF_COST = 1.5
_UNSEEN_LETTER_COST = 10.0

_WORD_START = " " * (NGRAM_ORDER - 1)
_LETTER = r"[^\W\d_]"
_SIGN = f"[{re.escape(''.join(LEET_SUBSTITUTIONS))}]"
_SYMBOL = f"(?:{_LETTER}|{_SIGN})"
# Matches three or more separated single characters, or a word with a doubled letter or a leet
# character next to a letter. Trailing exclamation marks are treated as punctuation.
_OBFUSCATION_PATTERN = re.compile(
    rf"""(?<!{_LETTER})(?<!{_SIGN})(?:
        {_SYMBOL}(?:[{re.escape(SEPARATORS)}]{{1,3}}{_SYMBOL}(?![^\W_])){{2,}}
      | {_LETTER}*?({_LETTER})\1{_SYMBOL}*+
      | {_LETTER}++(?!!++(?!\w)){_SIGN}{_SYMBOL}*+
      | {_SIGN}++{_LETTER}{_SYMBOL}*+
    )""",
    re.VERBOSE,
)

Lattice = Iterable[Sequence[tuple[str, float]]]


class CharacterModel:
    """Character n-gram model that scores letters within a word, with backoff to shorter contexts."""

    def __init__(self, counts: Mapping[str, int]):
        """Build from `counts` of `NGRAM_ORDER`-grams of words with leading spaces and one trailing."""
        ngram_counts = Counter()
        context_counts = Counter()
        for ngram, count in counts.items():
            for start in range(NGRAM_ORDER):
                ngram_counts[ngram[start:]] += count
                context_counts[ngram[start:-1]] += count
        self._costs = {
            g: math.log((context_counts[g[:-1]] + 1) / count)
            for g, count in ngram_counts.items()
        }

    def extend(self, state: str, text: str) -> tuple[str, float]:
        """Return the state after consuming `text`, and its cost. Any non-letter ends the word."""
        cost = 0.0
        for character in text:
            if character.isalpha():
                cost += self._cost(state + character)
                state = state[1:] + character
            elif state != _WORD_START:
                cost += self._cost(state + " ")
                state = _WORD_START
        return state, cost

    def knows(self, word: str) -> bool:
        """Return whether every n-gram of the word was seen in training."""
        padded = f"{_WORD_START}{word} "
        return all(
            padded[i : i + NGRAM_ORDER] in self._costs for i in range(len(word) + 1)
        )

    def _cost(self, ngram: str) -> float:
        for n_backoffs in range(NGRAM_ORDER):
            if (cost := self._costs.get(ngram[n_backoffs:])) is not None:
                return cost + n_backoffs * _BACKOFF_COST
        return _UNSEEN_LETTER_COST + NGRAM_ORDER * _BACKOFF_COST


class Deobfuscator:
    """Lowercases text and decodes its potentially obfuscated spans."""

    def __init__(self, model: CharacterModel):
        self.model = model

    def restore(self, text: str) -> str:
        decode = self._decode
        return _OBFUSCATION_PATTERN.sub(lambda match: decode(match[0]), text.lower())

    @cached_property
    def _decode(self) -> Callable[[str], str]:
        """Memoized decoder that leaves a word unchanged if the model has seen all its n-grams."""

        @lru_cache(2**17)
        def decode(observed: str) -> str:
            return (
                observed
                if self.model.knows(observed)
                else viterbi_decode(build_lattice(observed), self.model)
            )

        return decode


def build_lattice(observed: str) -> Lattice:
    """Yield (candidate, cost) pairs for each run of identical characters, literal run first."""
    for character, group in groupby(observed):
        run = "".join(group)
        if character in SEPARATORS:
            yield [(run, 0.0), ("", SPACING_COST)]
            continue
        is_leet = character in LEET_SUBSTITUTIONS
        candidates = {run: SIGN_COST if is_leet and character != "!" else 0.0}
        for letter in LEET_SUBSTITUTIONS.get(character, character):
            for n_letters in range(1, min(len(run), 2) + 1):
                cost = SUBSTITUTION_COST * is_leet + REPETITION_COST * (
                    n_letters < len(run)
                )
                candidates.setdefault(letter * n_letters, cost)
        yield list(candidates.items())


def viterbi_decode(lattice: Lattice, model: CharacterModel) -> str:
    """Return the lowest-cost decoding. Only the best path to each state needs to be kept."""
    paths: dict[str, tuple[float, tuple]] = {_WORD_START: (0.0, ())}
    for segments in [*lattice, [(" ", 0.0)]]:
        next_paths = {}
        for state, (cost, path) in paths.items():
            for segment, channel_cost in segments:
                next_state, model_cost = model.extend(state, segment)
                total_cost = cost + channel_cost + model_cost
                if (
                    next_state not in next_paths
                    or total_cost < next_paths[next_state][0]
                ):
                    next_paths[next_state] = total_cost, (path, segment)
        paths = next_paths
    segments, (path, _) = [], paths[_WORD_START][1]
    while path:
        path, segment = path
        segments.append(segment)
    return "".join(reversed(segments))
