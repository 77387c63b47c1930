"""Find candidate credentials in text and extract their numeric features."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 48

# Matches an ASCII-armoured private key, including one with JSON-escaped line breaks. For a
# truncated key, the match ends at the last Base64 line so that the following text is preserved.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"(?:\s|\\[nr])"
_PRIVATE_KEY_BLOCK = (
    rf"-----BEGIN {_KEY_LABEL}"
    rf"(?:{_BREAK}+(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]{{0,80}}){{0,3}}"
    rf"(?:[A-Za-z0-9+/=\s\\]*-----END {_KEY_LABEL}|(?:{_BREAK}*[A-Za-z0-9+/=]{{16,}})+)"
)

# Each alternative captures the candidate in a group named after its kind. The pattern only uses
# syntax supported by both RE2 and Python, so that Arrow can use it to prefilter texts.
CANDIDATE = "|".join(
    (
        f"(?P<private_key>{_PRIVATE_KEY_BLOCK})",
        r"://[^\s/:@]{1,64}:(?P<url_password>[^\s/@]{4,})@",
        r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|key)"
        r"""["']?[ \t]{0,8}(?::=|=>|[:=])[ \t]{0,8}["']?(?P<assigned>[^\s"',;]{6,})""",
        r"\b(?P<web_token>eyJ[\w-]{8,}(?:\.[\w-]{8,})*)",
        r"\b(?P<long_token>[A-Za-z0-9][\w+/-]{19,}={0,2})",
    )
)

# Key prefixes used by well-known issuers.
ISSUER_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "xoxb-",
        "xoxp-",
    ),
    *("sk_live_", "rk_live_", "sk-", "hf_", "npm_", "eyJ", "-----BEGIN"),
)

# Keywords found near credentials, near false positives, and in placeholders, respectively.
SECRET_WORDS = frozenset(
    "password passwd passphrase pwd secret token key apikey credential credentials bearer".split()
)
HARMLESS_WORDS = frozenset(
    "commit revision sha md checksum digest hash etag uuid id trace build public cache sort".split()
)
PLACEHOLDER_WORDS = frozenset(
    """your here example sample dummy placeholder changeme change replace insert redacted hidden
    xxx todo none null true false string required""".split()
)
# Common words in identifiers, paths and prose.
COMMON_WORDS = frozenset(
    """abstract access account admin api application article base blog buffer cache client common
    config connection content context controller create data default delete docs download element
    env environ error event exception factory field file format get handler home images index input
    internal item java length lib list load local main manager message model module name network new
    news object option output page path process product provider read request resource response
    result script server service session set settings share source static stream system table test
    the type update user util value version view with write""".split()
)
DICTIONARY = SECRET_WORDS | PLACEHOLDER_WORDS | COMMON_WORDS

_CANDIDATE = re.compile(CANDIDATE, re.ASCII)
_ASSIGNMENT = re.compile(r"""["']?[ \t]{0,8}[:=]""")
_DICTIONARY_WORD = re.compile(
    "|".join(sorted(DICTIONARY, key=lambda word: (-len(word), word)))
)
_PLACEHOLDER = re.compile("|".join(sorted(PLACEHOLDER_WORDS)))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SAMPLE_PATH = re.compile(
    r"test|example|sample|fixture|docs?/|\.md$|\.lock$", re.IGNORECASE
)
_SETTINGS_PATH = re.compile(
    r"\.env|config|settings|secret|deploy|\.ya?ml$", re.IGNORECASE
)


class Candidate(NamedTuple):
    """A span that may be a credential, measured in code points with a zero-based offset."""

    start: int
    length: int
    kind: str
    features: list[float]


def find_candidates(text: str, path: str) -> Iterator[Candidate]:
    """Yield non-overlapping candidates in order of appearance."""
    pos = 0
    while match := _CANDIDATE.search(text, pos):
        if match.lastgroup == "long_token":
            match = _match_assigned_value(text, *match.span("long_token")) or match
        # Unlike other assigned values, a private key block continues past its first space.
        if match["assigned"] == "-----BEGIN":
            match = _CANDIDATE.match(text, match.start("assigned")) or match
        (start, end), pos = match.span(match.lastgroup), match.end()
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        features = describe(
            text[start:end], before, text[end : end + CONTEXT_CHARS], path
        )
        yield Candidate(start, end - start, match.lastgroup, list(features.values()))


def _match_assigned_value(text: str, start: int, end: int) -> re.Match[str] | None:
    """Match the assigned value if a long token is a variable name, as in ``DB_ADMIN_PASSWORD=``."""
    name_end = start + len(text[start:end].rstrip("="))
    if _ASSIGNMENT.match(text, name_end):
        for word in SECRET_WORDS:
            match = _CANDIDATE.match(text, name_end - len(word))
            if match and match.lastgroup == "assigned":
                return match
    return None


def describe(candidate: str, before: str, after: str, path: str) -> dict[str, float]:
    """Extract classifier features from a candidate, its context and its document's path."""
    length = max(len(candidate), 1)
    lowered = candidate.lower()
    char_classes = "".join(map(_character_class, candidate))
    probabilities = [count / length for count in Counter(candidate).values()]
    words_before = [word.lower() for word in _NAME_WORD.findall(before)][-3:]
    context_words = (
        words_before + [word.lower() for word in _NAME_WORD.findall(after)][:2]
    )
    code_point_deltas = [abs(ord(a) - ord(b)) for a, b in pairwise(candidate)]
    features = {
        "length": len(candidate),
        "entropy": -sum(p * math.log2(p) for p in probabilities),
        "digit_share": char_classes.count("9") / length,
        "capital_share": char_classes.count("A") / length,
        "symbol_share": char_classes.count("-") / length,
        "hexadecimal_share": sum(
            character in "0123456789abcdef" for character in lowered
        )
        / length,
        "class_transitions": sum(a != b for a, b in pairwise(char_classes)) / length,
        "digit_transitions": sum(
            (a == "9") != (b == "9") for a, b in pairwise(char_classes)
        )
        / length,
        "stepwise_transitions": sum(delta <= 1 for delta in code_point_deltas) / length,
        "dictionary_coverage": sum(map(len, _DICTIONARY_WORD.findall(lowered)))
        / length,
        "placeholder_coverage": sum(map(len, _PLACEHOLDER.findall(lowered))) / length,
        "bracketed": any(character in "<>{}[]()" for character in candidate),
        "issuer_prefix": candidate.startswith(ISSUER_PREFIXES),
        "assigned": before.rstrip("\"' \t").endswith(("=", ":", ">")),
        "in_url": "://" in before.rpartition(" ")[2] and after.startswith("@"),
        "secret_neighbours": sum(word in SECRET_WORDS for word in words_before),
        "harmless_neighbours": sum(word in HARMLESS_WORDS for word in context_words),
        "sample_path": bool(_SAMPLE_PATH.search(path)),
        "settings_path": bool(_SETTINGS_PATH.search(path)),
    }
    return {name: float(value) for name, value in features.items()}


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else "-"
