"""Synthetic labelled findings to bootstrap the secret scan until manually reviewed findings are available.

All values are randomly generated to match the publicly documented formats of credentials and of common false
positives. None is or was a real credential.
"""

import base64
import string
import uuid
from collections.abc import Collection
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmbell.llm.secret_candidates import find_candidates
from firmbell.llm.secret_scan import FINDING_COLUMNS, REDACTED

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = f"{_ALPHANUMERIC}+/"
_URL_SAFE = f"{_ALPHANUMERIC}-_"

# Provider-issued keys, which are secrets in any context: (prefix, alphabet, number of random characters).
_ISSUED_KEYS = (
    ("AIza", _URL_SAFE, 35),
    ("AKIA", f"{string.ascii_uppercase}234567", 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("eyJ", _URL_SAFE, 120),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC, 48),
)
_CREDENTIAL_NAMES = "access_token api_key apiKey auth client_secret DB_PASS passwd password pwd secret token".split()
_IDENTIFIER_NAMES = "checksum commit digest etag hash integrity md5 order request_id revision sha256 uuid".split()
_PLACEHOLDER_VALUES = (
    "changeme",
    "your_api_key_here",
    "<password>",
    "${SECRET_TOKEN}",
    "********",
    "undefined",
    REDACTED,
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "export {}={}",
)
_NON_ASSIGNMENT_TEMPLATES = ("login --{} {}", "<{0}>{1}</{0}>")
_CONFIG_VALUES = (
    "true",
    "false",
    "null",
    "None",
    "yes",
    "0",
    "1",
    "42",
    "3600",
    "v2",
    "utf-8",
    "x",
    "...",
    "{",
    "[]",
    "=",
)

# Prose has no informative path. Config files contain secrets more often than examples and generated files do.
_NON_CONFIG_PATHS = ("", "crawl", "forum", "src/main.py", "lib/client.js")
_CONFIG_PATHS = (".env", "config/prod.yaml", "deploy/settings.toml")
_NON_SECRET_PATHS = (
    "README.md",
    "docs/usage.md",
    "tests/fixtures.py",
    "package-lock.json",
    "dist/app.min.js",
)


class _LineGenerator:
    """Generates lines that each contain one secret or non-secret value."""

    def __init__(self, dictionary: Collection[str], seed: int):
        self.random = Random(seed)
        self._words = sorted(dictionary) or ["word"]

    def with_secret(self) -> tuple[str, str]:
        """Return a random line and the secret it contains."""
        choice = self.random.choice
        prefix, alphabet, length = choice(_ISSUED_KEYS)
        issued_key, password = prefix + self._drawn(alphabet, length), self._password(
            choice(["", "!#$%&*", "!$,;"])
        )
        pem_body = "\n".join(
            self._drawn(_BASE64, 64) for _ in range(self.random.randint(2, 6))
        )
        template, secret = choice(
            [
                ("{}", issued_key),
                ("{}", issued_key),
                (self._assigned(_CREDENTIAL_NAMES, "{}"), issued_key),
                (self._assigned(_CREDENTIAL_NAMES, "{}"), self._noise()),
                (self._assigned(_CREDENTIAL_NAMES, "{}"), self._noise()),
                (self._assigned(_CREDENTIAL_NAMES, "{}"), password),
                (
                    f'{choice(_CREDENTIAL_NAMES)} = "{{}}"',
                    self._password("!#$%&*,,;;  "),
                ),
                (
                    choice(_NON_ASSIGNMENT_TEMPLATES).format(
                        choice(["password", "token"]), "{}"
                    ),
                    choice([password, self._noise()]),
                ),
                ("Authorization: Bearer {}", self._noise()),
                (
                    f"postgres://{self._joined('.', choice([0, 1, 1, 12]))}:{{}}@db.example/app",
                    password,
                ),
                (
                    "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
                    pem_body,
                ),
            ]
        )
        return template.format(secret), secret

    def without_secret(self) -> str:
        choice = self.random.choice
        count = self.random.randint(3, 6)
        long_word = "".join(
            word[: self.random.randint(2, 5)]
            for word in self.random.choices(self._words, k=count + 5)
        )
        pseudoword = "".join(
            self._drawn(string.ascii_lowercase, choice([1, 1, 2])) + choice("aeiou")
            for _ in range(12)
        )
        word = choice([str.lower, str.capitalize, str.upper])(
            choice([long_word, pseudoword])
        )
        identifier = choice(
            [
                self._joined(choice("_-/"), count),
                self._joined(" ", count).title().replace(" ", ""),
            ]
        )
        placeholder = choice(
            [
                choice(_PLACEHOLDER_VALUES),
                choice("xX0") * 4 * count,
                self._joined(choice("._"), count - 2),
            ]
        )
        prose = word[: self.random.randint(1, 12)] + choice(
            ["", "", "", ".", "!", "?", ")"]
        )
        return choice(
            [
                word,
                word[: self.random.randint(16, 24)],
                identifier
                + choice(["", "", self._drawn(string.digits, 2), "@mail.example"]),
                self._drawn(string.digits, self.random.randint(16, 22)),
                str(uuid.UUID(int=self.random.getrandbits(128))),
                f"{choice(['', *_IDENTIFIER_NAMES])} {self._drawn(_HEX, choice([32, 40, 64]))}",
                self._assigned(_IDENTIFIER_NAMES, self._noise()),
                self._assigned(_CREDENTIAL_NAMES, placeholder),
                self._assigned(
                    _CREDENTIAL_NAMES,
                    choice(
                        [prose, prose, choice(_CONFIG_VALUES), self._joined(" ", count)]
                    ),
                ),
                choice(_NON_ASSIGNMENT_TEMPLATES).format(
                    choice(["password", "token"]), choice([placeholder, prose])
                ),
                f"https://site.example/{choice([identifier, self._drawn(_HEX, 32)])}",
                f"postgres://user:{choice(['pass', 'password', *_PLACEHOLDER_VALUES])}@localhost/app",
            ]
        )

    def amid_prose(self, line: str) -> str:
        text = f"{self._joined(' ', self.random.randint(0, 5))} {line} {self._joined(' ', self.random.randint(0, 3))}"
        return text.upper() if self.random.random() < 0.1 else text

    def path(self, is_secret: bool) -> str:
        likely_paths, unlikely_paths = (
            (_CONFIG_PATHS, _NON_SECRET_PATHS)
            if is_secret
            else (_NON_SECRET_PATHS, _CONFIG_PATHS)
        )
        return self.random.choice(
            *self.random.choices(
                [_NON_CONFIG_PATHS, likely_paths, unlikely_paths], [6, 3, 1]
            )
        )

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def _joined(self, separator: str, count: int) -> str:
        return separator.join(self.random.choices(self._words, k=count))

    def _password(self, symbols: str) -> str:
        length = self.random.randint(
            *self.random.choice([(5, 9), (10, 24), (10, 24), (10, 24), (25, 400)])
        )
        return self._drawn(_ALPHANUMERIC + symbols, length)

    def _noise(self) -> str:
        alphabet = self.random.choice([_HEX, _HEX, _ALPHANUMERIC, _BASE64])
        return self._drawn(alphabet, self.random.choice([24, 32, 40, 64]))

    def _assigned(self, names: list[str], value: str) -> str:
        return self.random.choice(_ASSIGNMENT_TEMPLATES).format(
            self.random.choice(names), value
        )


def vocabulary_words(ranks_path: str) -> frozenset[str]:
    """Return the tokens in a BPE rank file that consist of three or more lowercase ASCII letters."""
    tokens = (
        base64.b64decode(token).strip()
        for token in Path(ranks_path).read_bytes().split()[::2]
    )
    return frozenset(
        token.decode()
        for token in tokens
        if len(token) >= 3 and token.isalpha() and token.islower()
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Collection[str],
    num_lines: int = 9000,
    seed: int = 0,
) -> DataFrame:
    """Return (path, before, value, after, is_secret) for candidates in synthetic lines, a third of which contain a secret."""
    generator = _LineGenerator(dictionary, seed)
    samples = [
        (generator.without_secret(), "") if line_index % 3 else generator.with_secret()
        for line_index in range(num_lines)
    ]
    texts = [generator.amid_prose(line) for line, _ in samples]
    findings = []
    for line_index, candidates in find_candidates(pa.array(texts)).items():
        secret = samples[line_index][1].upper()
        for before, value, after in (
            candidate.in_context(texts[line_index]) for candidate in candidates
        ):
            if secret in ("", value.upper()):
                findings.append(
                    (generator.path(bool(secret)), before, value, after, bool(secret))
                )
    return spark.createDataFrame(
        pa.table(list(zip(*findings)), names=[*FINDING_COLUMNS, "is_secret"])
    ).coalesce(1)
