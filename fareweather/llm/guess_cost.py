"""Estimate password guess counts by minimum-cost segmentation (based on Wheeler, 2016).

The model assumes an attacker tries dictionary words, dates, repeats, sequences and keyboard walks
first. Each matching span has a cost in bits, the rest is brute-forced, and dynamic programming
finds the minimum-cost segmentation. Values are processed without truncation, in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords and their base words, roughly in descending order of likelihood.
COMMON_WORDS = """
    password qwerty admin welcome letmein login secret pass love iloveyou dragon monkey master
    hello test guest root user default sunshine princess football baseball shadow superman batman
    summer winter spring autumn freedom whatever trust access flower cookie chocolate computer
    internet server database company office money orange purple silver golden diamond ginger pepper
    soccer hockey tiger bear eagle horse dog cat angel baby happy lucky magic star moon sun blue red
    green black white michael jennifer jessica thomas daniel robert charlie george andrew john anna
    maria david james london berlin paris madrid january february march april may june july august
    september october november december monday friday correct battery staple open sesame super key
    token change passwort hallo bonjour soleil contraseña hola amor the you and not new my me
""".split()
# Common leetspeak substitutions.
_LEET_TRANSLATION = str.maketrans("@4310$57!", "aaeiossti")
# QWERTY layout, unshifted and shifted. Each row starts half a key to the right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = frozenset("".join(_SHIFTED_KEYBOARD_ROWS))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
# Date formats, each paired with the size of its search space.
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR})())"), 200)] + [
    (re.compile(f"(?=({first}([-/._]?){second}\\2{third}))"), 366 * years)
    for year, years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]
# The attacker must also guess the pattern type of each segment.
_BITS_PER_SEGMENT = 2.0
_MIN_RUN_LENGTH = 3
_BRUTE_FORCE = "brute_force"


class Segment(NamedTuple):
    """A span of a value, its pattern type and its cost in bits (log2 of the guess count)."""

    start: int
    end: int
    pattern: str
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using the dictionary ``words``, ordered from most to least likely."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        distinct = dict.fromkeys(_plain(word) for word in words)
        self._ranks = {word: rank for rank, word in enumerate(distinct, 1)}
        self._prefixes = {
            word[: end + 1] for word in distinct for end in range(len(word))
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost of ``value`` in bits and the corresponding segmentation."""
        by_end = defaultdict(list)
        matchers = (
            self._words,
            self._repeats,
            _match_dates,
            _match_sequences,
            _match_keyboard_walks,
        )
        for segment in chain.from_iterable(matcher(value) for matcher in matchers):
            by_end[segment.end].append(segment)
        bits_per_char = log2(_alphabet_size(value))
        costs, backpointers = [0.0], [None]
        # Brute force has a constant cost per character, so only its lowest-cost start matters.
        brute_start, brute_base = 0, inf
        for end in range(1, len(value) + 1):
            if (base := costs[end - 1] - (end - 1) * bits_per_char) < brute_base:
                brute_start, brute_base = end - 1, base
            brute_force = Segment(
                brute_start, end, _BRUTE_FORCE, (end - brute_start) * bits_per_char
            )
            best = min(
                [*by_end.pop(end, ()), brute_force],
                key=lambda s: costs[s.start] + s.bits,
            )
            costs.append(costs[best.start] + best.bits + _BITS_PER_SEGMENT)
            backpointers.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return costs[-1], segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = _plain(value)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    bits = log2(self._ranks[word]) + _variation_bits(
                        value[start:end], word
                    )
                    yield Segment(start, end, "word", bits)
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Match consecutive repeats of any length, using recurring n-grams as candidate starts."""
        for width in (1, _MIN_RUN_LENGTH):
            last_seen, covered_end = {}, 0
            for i in range(len(value)):
                start, last_seen[value[i : i + width]] = (
                    last_seen.get(value[i : i + width], -1),
                    i,
                )
                if start < covered_end:
                    continue
                period, end = i - start, i
                while end < len(value) and value[end] == value[end - period]:
                    end += 1
                if (n_repeats := (end - start) // period) > 1:
                    covered_end = start + n_repeats * period
                    unit_bits = self.cheapest(value[start:i])[0] - _BITS_PER_SEGMENT
                    yield Segment(
                        start, covered_end, "repeat", unit_bits + log2(n_repeats)
                    )
                elif end - i > _MIN_RUN_LENGTH:
                    covered_end = start + end - i


def _plain(text: str) -> str:
    """Lowercase the text and reverse leetspeak substitutions, preserving its length."""
    return "".join(character.lower()[0] for character in text).translate(
        _LEET_TRANSLATION
    )


def _variation_bits(original: str, word: str) -> float:
    substitutions = sum(
        actual != expected for actual, expected in zip(original.lower(), word)
    )
    if original == original.lower():
        return substitutions
    has_common_casing = original in (original.upper(), original.capitalize())
    return substitutions + (1 if has_common_casing else len(original))


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, count in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(*match.span(1), "date", log2(count) + 2 * bool(match[2]))


def _match_sequences(value: str) -> Iterator[Segment]:
    steps = [ord(right) - ord(left) for left, right in pairwise(value)]
    for start, end in _runs(steps, lambda step: step if abs(step) == 1 else None):
        choices = 4 if value[start] in "aAzZ019" else _alphabet_size(value[start])
        yield Segment(start, end, "sequence", log2(2 * choices * (end - start)))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = map(_KEY_POSITIONS.get, value)
    moves = [
        src and dst and (dst[0] - src[0], dst[1] - src[1])
        for src, dst in pairwise(positions)
    ]
    adjacent_runs = _runs(moves, _ADJACENT_KEY_OFFSETS.__contains__)
    straight_runs = _runs(moves, lambda move: move in _ADJACENT_KEY_OFFSETS and move)
    for start, end in chain(adjacent_runs, straight_runs):
        n_directions = sum(1 for _ in groupby(moves[start : end - 1]))
        n_shifted = sum(key in _SHIFTED_KEYS for key in value[start:end])
        shift_penalty = min(n_shifted, end - start - n_shifted)
        bits = (
            log2(len(_KEY_POSITIONS))
            + n_directions * log2(len(_ADJACENT_KEY_OFFSETS))
            + 2 * shift_penalty
        )
        yield Segment(start, end, "walk", bits + log2(end - start))


def _runs(steps: list, key_fn: Callable[..., Hashable]) -> Iterator[tuple[int, int]]:
    """Yield spans of at least ``_MIN_RUN_LENGTH`` characters whose steps share a truthy key."""
    start = 0
    for key, run in groupby(steps, key_fn):
        length = sum(1 for _ in run)
        if key and length + 1 >= _MIN_RUN_LENGTH:
            yield start, start + length + 1
        start += length


def _alphabet_size(value: str) -> int:
    chars = set(value)
    char_classes = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    size = sum(count for predicate, count in char_classes if any(map(predicate, chars)))
    return size + 33 * (not size or not all(map(str.isalnum, chars)))
