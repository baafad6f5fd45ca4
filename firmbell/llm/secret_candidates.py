"""Regex detection of candidate credentials, and the features used to separate real secrets from false positives."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SECRET_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)[0-9]*"
)
# A quoted value ends at its closing quote. An unquoted value ends at whitespace or a delimiting comma or semicolon.
_SECRET_VALUE_PATTERN = r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|["']?((?:[^\s"',;]|[,;](?!\w*+[=:]|[\s"']|\Z))++))"""

# Candidate kinds in precedence order. Each pattern is a (prefix, suffix) pair whose last matched group is the value.
# The prefix behaves the same in RE2, which is used to prefilter the texts. Neither part limits the match length.
PATTERNS = {
    "private_key": (
        r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----",
        r"\s*([A-Za-z0-9+/\\][A-Za-z0-9+/=\\\s]{38,}[A-Za-z0-9+/=])",
    ),
    "url_password": (r"://[^\s/:]*:", r"([^\s/]+)@"),
    "assigned": (
        rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])""",
        rf"[ \t]*+{_SECRET_VALUE_PATTERN}",
    ),
    "option": (
        rf"(?:^|\s)--?(?:[a-z]+-)*{_SECRET_NAME_PATTERN}[ \t]",
        rf"[ \t]*+(?!--){_SECRET_VALUE_PATTERN}",
    ),
    "element": (rf"{_SECRET_NAME_PATTERN}>", r"\s*+([^<>\n]*[^<>\s])\s*+</"),
    "opaque": (r"([A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})", ""),
}
CONTEXT_CHARACTERS = 48

# Context keywords indicate the type of a nearby value. Path keywords indicate the purpose of a file.
CONTEXT_KEYWORDS = {
    "credential": (
        "access api auth authorization bearer credential key pass passphrase passwd password private pwd secret token"
    ),
    "identifier": (
        "card checksum commit digest etag hash id integrity md number order revision sha tracking uuid version"
    ),
    "specimen": "dummy example fake placeholder sample test todo your",
}
PATH_KEYWORDS = {
    "settings": "cfg conf config credentials deploy env ini pem prod properties secrets settings toml yaml yml",
    "illustration": "doc docs example examples fixtures md mock readme sample spec test tests",
    "generated": "css dist lock map min sum svg vendor",
}
# Publicly documented prefixes of access keys and tokens.
ISSUER_PREFIXES = (
    "AIza AKIA ASIA eyJ gho_ ghp_ github_pat_ glpat- npm_ sk- sk_live_ xoxb-".split()
)

FEATURES = (
    "length",
    "entropy",
    "digit_share",
    "upper_share",
    "lower_share",
    "symbol_share",
    "hex_share",
    "vowel_share",
    "class_changes",
    "case_changes",
    "digit_changes",
    "repeats_and_steps",
    "covered_by_short_words",
    "covered_by_long_words",
    "has_issuer_prefix",
    *(f"path_is_{category}" for category in PATH_KEYWORDS),
    *(
        f"{prefix}_{category}"
        for prefix in ("named_as", "near")
        for category in CONTEXT_KEYWORDS
    ),
    "is_assigned",
    "is_in_url",
    "precedes_at_sign",
    "blank_share",
    "classes",
)

_MAX_WORD_LENGTH = 16
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""[:=]>?[ \t]*["']?\Z""")
_PADDING = re.compile(r"[ \t]{2,}")
_URL = re.compile(r"://\S*\Z")


class Candidate(NamedTuple):
    """A possible secret at character offsets ``[start, end)``, matched by the pattern for ``kind``."""

    start: int
    end: int
    kind: str

    def in_context(self, text: str) -> tuple[str, str, str]:
        """Return the left context, the value and the right context.

        Runs of spaces and tabs on the left collapse to one space, so padding cannot push the key name out of the window.
        """
        before, lookback = "", 0
        while len(before) < CONTEXT_CHARACTERS and lookback < self.start:
            lookback = min(2 * lookback + CONTEXT_CHARACTERS, self.start)
            before = _PADDING.sub(" ", text[self.start - lookback : self.start])[
                -CONTEXT_CHARACTERS:
            ]
        return (
            before,
            text[self.start : self.end],
            text[self.end : self.end + CONTEXT_CHARACTERS],
        )


def _iter_value_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) span of each matched value, including matches that start inside a matched value."""
    for match in pattern.finditer(text):
        yield (span := match.span(match.lastindex))
        if span[0] > match.start():
            nested_matches = takewhile(
                lambda inner: inner.start() < span[1], pattern.finditer(text, span[0])
            )
            yield from (inner.span(inner.lastindex) for inner in nested_matches)


def find_candidates(texts: pa.Array) -> dict[int, list[Candidate]]:
    """Return each text's candidates in precedence order, keyed by row index. Texts without candidates are omitted.

    Identical spans are deduplicated, but candidates can overlap, such as a key inside a quoted sentence.
    """
    spans_by_row = defaultdict(dict)
    for kind, (prefix, suffix) in PATTERNS.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, prefix).fill_null(False)
        ).tolist():
            for span in _iter_value_spans(
                re.compile(prefix + suffix, re.ASCII), texts[row].as_py()
            ):
                spans_by_row[row].setdefault(span, kind)
    return {
        row: [Candidate(*span, kind) for span, kind in spans_by_row[row].items()]
        for row in sorted(spans_by_row)
    }


def _dictionary_coverage(
    value: str, dictionary: Collection[str], min_length: int
) -> float:
    """Return the fraction of characters covered by dictionary words of at least ``min_length`` letters."""
    covered = 0
    for letters in re.findall("[a-z]+", value.lower()):
        covered_end = 0
        for start in range(len(letters) - min_length + 1):
            for end in range(
                min(start + _MAX_WORD_LENGTH, len(letters)),
                max(start + min_length - 1, covered_end),
                -1,
            ):
                if letters[start:end] in dictionary:
                    covered = covered + end - max(start, covered_end)
                    covered_end = end
                    break
    return covered / len(value)


def _classify_character(character: str) -> str:
    return (
        "9"
        if character.isdigit()
        else "A" if character.isupper() else "a" if character.islower() else "-"
    )


def _match_keyword_categories(words: list[str], lexicon: dict[str, str]) -> list[bool]:
    return [
        any(f" {word.lower()} " in f" {keywords} " for word in words)
        for keywords in lexicon.values()
    ]


def extract_features(
    path: str, before: str, value: str, after: str, dictionary: Collection[str]
) -> list[float]:
    """Return the feature vector in ``FEATURES`` order. ``value`` must not be empty."""
    length = len(value)
    char_classes = [_classify_character(character) for character in value]
    class_counts = Counter(char_classes)
    transitions = Counter(map("".join, pairwise(char_classes)))
    words_before = _WORD.findall(before)
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(class_counts[char_class] / length for char_class in "9Aa-"),
        len(re.findall("[0-9a-fA-F]", value)) / length,
        len(re.findall("[aeiouAEIOU]", value)) / length,
        sum(count for pair, count in transitions.items() if pair[0] != pair[1])
        / length,
        (transitions["aA"] + transitions["Aa"]) / length,
        sum(transitions[pair] for pair in ("a9", "9a", "A9", "9A")) / length,
        sum(0 <= ord(second) - ord(first) <= 1 for first, second in pairwise(value))
        / length,
        _dictionary_coverage(value, dictionary, 3),
        _dictionary_coverage(value, dictionary, 4),
        value.lower().startswith(tuple(map(str.lower, ISSUER_PREFIXES))),
        *_match_keyword_categories(_WORD.findall(path), PATH_KEYWORDS),
        *_match_keyword_categories(words_before[-1:], CONTEXT_KEYWORDS),
        *_match_keyword_categories(
            words_before[-4:] + _WORD.findall(after)[:2], CONTEXT_KEYWORDS
        ),
        bool(_ASSIGNMENT.search(before)),
        bool(_URL.search(before)),
        after.startswith("@"),
        value.count(" ") / length,
        len(class_counts),
    ]
