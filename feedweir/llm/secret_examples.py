"""Synthetic labelled findings for bootstrapping a model before any reviewed findings exist.

Real credentials must not be stored as training data, so these examples are randomly generated in
the formats of credentials and common false positives. None of them is a valid credential.
"""

from __future__ import annotations

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedweir.llm.secret_candidates import (
    COMMON_WORDS,
    ISSUER_PREFIXES,
    PLACEHOLDER_WORDS,
)
from feedweir.storage.snapshots import create_small_df

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_PASSWORD_NAMES = ("password", "passwd", "db_password", "pwd", "passphrase")
_KEY_NAMES = (
    "token",
    "secret",
    "api_key",
    "apiKey",
    "access_token",
    "client_secret",
    "secret_key",
)
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "cache_key",
    "hash",
)
_ASSIGNMENT_SEPARATORS = ("=", " = ", ": ", '="', ' = "', " = '", '": "')
_PLAIN_PATHS = ("", "web", "forum", "src/main.py", "notes.txt")
_SETTINGS_PATHS = (".env", "config/settings.py", "deploy/values.yaml")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "poetry.lock",
)

_CandidateWithContext = tuple[str, str, str]


class _ExampleGenerator(random.Random):
    """Generates random candidates with their surrounding context."""

    def run_of(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def pronounceable(self, syllables: int) -> str:
        onsets = [self.run_of("bcdfghklmnprstwz", 1, 3) for _ in range(syllables)]
        return self.recased("".join(onset + self.choice("aeiou") for onset in onsets))

    def recased(self, word: str) -> str:
        return self.choice((word, word, word, word.upper(), word.capitalize()))

    def words(self, count: int) -> list[str]:
        return self.choices(sorted(COMMON_WORDS), k=count)

    def prose(self) -> str:
        return " ".join(
            self.choice((word, self.pronounceable(2))) for word in self.words(4)
        )

    def assigned(self, names: tuple[str, ...], value: str) -> _CandidateWithContext:
        separator = self.choice(_ASSIGNMENT_SEPARATORS)
        return (
            self.recased(self.choice(names)) + separator,
            value,
            separator[-1].strip("=: "),
        )

    def digest(self) -> str:
        length = self.choice((16, 20, 24, 32, 40, 64))
        return self.recased(self.run_of(_HEX, length, length))

    def key(self) -> str:
        alphabet = self.choice((_ALPHANUMERIC, _BASE64))
        return self.choice((self.digest(), self.run_of(alphabet, 16, 64)))

    def issued_key(self) -> str:
        prefix = self.choice(ISSUER_PREFIXES)
        if prefix.startswith("-"):
            return f"{prefix} PRIVATE KEY-----\n{self.run_of(_BASE64, 64, 900)}"
        if prefix.isupper():
            return prefix + self.run_of(
                self.choice((_UPPERCASE_ALPHANUMERIC, string.ascii_uppercase)), 16, 16
            )
        return prefix + self.run_of(self.choice((_ALPHANUMERIC, _HEX)), 20, 60)

    def password(self) -> str:
        memorable = self.pronounceable(self.randint(2, 4)) + self.run_of(
            string.digits + "!#", 1, 4
        )
        generated = self.run_of(self.choice((_ALPHANUMERIC + "!#$%&*", _HEX)), 8, 24)
        return self.choice((memorable, generated))

    def placeholder(self) -> str:
        word = self.choice(sorted(PLACEHOLDER_WORDS))
        name = self.choice(_KEY_NAMES)
        masked = self.choice(("", "sk-", "AKIA")) + self.choice("xX*0") * self.randint(
            8, 32
        )
        references = (
            f"${{{name.upper()}}}",
            f"os.environ[{name}]",
            ".".join(self.words(2)),
        )
        literals = (
            self.recased(f"{word}_{name}"),
            f"<{name}>",
            f"[{word.upper()}]",
            word * 2,
        )
        return self.choice((masked, *references, *literals))

    def secret(self) -> _CandidateWithContext:
        variants = (
            self.assigned(_KEY_NAMES, self.key()),
            self.assigned(_KEY_NAMES, self.choice((self.key(), self.issued_key()))),
            self.assigned(_PASSWORD_NAMES, self.password()),
            ("", self.issued_key(), ""),
            ("", self.issued_key(), ""),
            (
                self.choice(("Authorization: Bearer ", "the secret key is ")),
                self.key(),
                "",
            ),
            (
                f"postgres://{self.pronounceable(2)}:",
                self.password(),
                "@db.example.com",
            ),
        )
        return self.choice(variants)

    def look_alike(self) -> _CandidateWithContext:
        name = self.choice(("", "_", "-", "/")).join(map(self.recased, self.words(4)))
        variants = (
            self.assigned(_DIGEST_NAMES, self.digest()),
            self.assigned(_KEY_NAMES + _PASSWORD_NAMES, self.placeholder()),
            self.assigned(_KEY_NAMES + _PASSWORD_NAMES, self.placeholder()),
            (
                self.choice(("the key: ", "a secret: ")),
                self.pronounceable(3).lower(),
                "",
            ),
            (self.choice(("", "commit ", "revision ")), self.digest(), ""),
            ("", str(uuid.UUID(int=self.getrandbits(128))), ""),
            ("", self.run_of(string.digits, 20, 30), ""),
            ("", name + self.run_of(string.digits, 0, 4), ""),
            ("", self.pronounceable(self.randint(6, 14)), ""),
            ("", self.pronounceable(self.randint(6, 14)), ""),
        )
        return self.choice(variants)

    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        before, candidate, after = self.secret() if is_secret else self.look_alike()
        upweighted_paths = _SETTINGS_PATHS if is_secret else _SAMPLE_PATHS
        path = self.choice(
            2 * _PLAIN_PATHS + _SETTINGS_PATHS + _SAMPLE_PATHS + upweighted_paths
        )
        return (
            candidate,
            f"{self.prose()} {before}",
            f"{after} {self.prose()}",
            path,
            is_secret,
        )


def generate_synthetic_findings(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings with :data:`FINDING_SCHEMA`, half of them labelled as secrets."""
    generator = _ExampleGenerator(seed)
    return create_small_df(
        spark, (generator.finding(i % 2 == 0) for i in range(count)), FINDING_SCHEMA
    )
