"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation (after Wheeler, 2016).

Costs are log10 guess counts, so the costs of consecutive segments are additive.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf, log10
from typing import NamedTuple

# Common passwords and placeholders, most likely first.
COMMON_PASSWORDS = """
    password admin secret changeme welcome letmein login test example default master root guest user pass token key
    your here none null true false todo dummy sample redacted placeholder required hidden iloveyou dragon monkey
    football baseball sunshine princess shadow superman hello freedom whatever hunter summer winter spring autumn
""".split()

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
# Model the alphabet as a single-row keyboard so that sequences such as "abcd" match as keyboard walks.
ALPHABET_ROWS = ((string.ascii_lowercase, string.ascii_uppercase, 0),)
NEIGHBOUR_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")

DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
MONTH = "(?:0?[1-9]|1[0-2])"
YEAR = "(?:19|20)?[0-9]{2}"
DATE_ORDERS = ((DAY, MONTH, YEAR), (MONTH, DAY, YEAR), (YEAR, MONTH, DAY))
DATE_PATTERN = re.compile(
    "|".join(
        separator.join(order) for order in DATE_ORDERS for separator in ("", "[-/._]")
    )
)
FULL_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")
YEAR_GUESSES = 100

# Cap the length of words, keyboard walks and repeated units to keep the search linear in the input length.
MAX_SEGMENT_LENGTH = 32
REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{MAX_SEGMENT_LENGTH}}}{lazy_suffix})\1++", re.DOTALL)
    for lazy_suffix in ("?", "")
]
# An attacker must also guess which of the five patterns comes next.
SEGMENT_PENALTY = log10(5)


class Segment(NamedTuple):
    """A span ``[start, end)`` of the input matched by a single pattern."""

    pattern: str
    start: int
    end: int
    cost: float


def total_log10_guesses(segments: list[Segment]) -> float:
    """Return the log10 guess count of a full segmentation, or 0 if it is empty."""
    return sum(segment.cost for segment in segments) + SEGMENT_PENALTY * max(
        len(segments) - 1, 0
    )


def _key_positions(
    rows: Iterable[tuple[str, str, int]],
) -> dict[str, tuple[int, int, bool]]:
    return {
        key: (row, indent + 2 * column, keys is shifted)
        for row, (unshifted, shifted, indent) in enumerate(rows)
        for keys in (unshifted, shifted)
        for column, key in enumerate(keys)
    }


class PasswordStrengthEstimator:
    """Estimate password strength using a ranked dictionary of the common passwords followed by ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
        }
        self._layouts = [_key_positions(KEYBOARD_ROWS), _key_positions(ALPHABET_ROWS)]

    def segment(self, value: str) -> list[Segment]:
        """Return the segmentation that minimises ``total_log10_guesses``, using dynamic programming over prefixes."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        min_costs, last_segments = [0.0], []
        brute_force = Segment("brute_force", 0, 0, inf)
        for end, character in enumerate(value, 1):
            # The cheapest brute-force span ending here either extends the previous span or starts a new one.
            if min_costs[end - 1] < min_costs[brute_force.start] + brute_force.cost:
                brute_force = brute_force._replace(start=end - 1, cost=0.0)
            brute_force = brute_force._replace(
                end=end, cost=brute_force.cost + brute_force_cost(character)
            )
            best = min(
                [*matches_by_end[end], brute_force],
                key=lambda match: min_costs[match.start] + match.cost,
            )
            min_costs.append(min_costs[best.start] + best.cost + SEGMENT_PENALTY)
            last_segments.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all dictionary word, date, repeat and keyboard walk matches in ``value``."""
        walks = (_match_keyboard_walks(value, layout) for layout in self._layouts)
        return chain(
            self._words(value), _match_dates(value), self._repeats(value), *walks
        )

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = value.translate(LOWER_CASE)
        for variant in dict.fromkeys([lowered, lowered.translate(LEET_SUBSTITUTIONS)]):
            for start in range(len(value)):
                for end in range(
                    start + 2, min(start + MAX_SEGMENT_LENGTH, len(value)) + 1
                ):
                    if rank := self._ranks.get(word := variant[start:end]):
                        original = value[start:end]
                        n_changes = (
                            1
                            if original == word.upper()
                            else sum(a != b for a, b in zip(original, word))
                        )
                        yield Segment(
                            "word", start, end, log10(rank) + n_changes * log10(2)
                        )

    def _repeats(self, value: str) -> Iterator[Segment]:
        repeats = {
            (match.span(), match[1])
            for pattern in REPEAT_PATTERNS
            for match in pattern.finditer(value)
        }
        for (start, end), unit in sorted(repeats):
            yield Segment(
                "repeat",
                start,
                end,
                total_log10_guesses(self.segment(unit))
                + log10((end - start) // len(unit)),
            )


def brute_force_cost(character: str) -> float:
    """Return the log10 size of the character's class: digits, single-case letters or symbols."""
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_dates(value: str) -> Iterator[Segment]:
    for start in (digit.start() for digit in re.finditer("[0-9]", value)):
        if FULL_YEAR_PATTERN.match(value, start):
            yield Segment("date", start, start + 4, log10(YEAR_GUESSES))
        for end in range(start + 6, min(start + 10, len(value)) + 1):
            if DATE_PATTERN.fullmatch(value, start, end):
                separator_guesses = 1 if value[start:end].isdigit() else 4
                yield Segment(
                    "date", start, end, log10(365 * YEAR_GUESSES * separator_guesses)
                )


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int, bool]]
) -> Iterator[Segment]:
    """Yield keyboard walks, scored by start key, length, direction changes and shift toggles."""
    positions = [layout.get(character) for character in value]
    for start in range(len(value)):
        cost, direction = log10(len(layout)), None
        for i in range(start + 1, min(start + MAX_SEGMENT_LENGTH, len(value))):
            previous, current = positions[i - 1], positions[i]
            step = (
                previous
                and current
                and (current[0] - previous[0], current[1] - previous[1])
            )
            if step not in NEIGHBOUR_OFFSETS:
                break
            cost += (step != direction) * log10(len(NEIGHBOUR_OFFSETS)) + (
                previous[2] != current[2]
            ) * log10(2)
            direction = step
            if i - start >= 2:
                yield Segment(
                    "keyboard_walk", start, i + 1, cost + log10(i + 1 - start)
                )
