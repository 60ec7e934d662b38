"""Labelled findings to bootstrap the secret scanner until a team has triaged its own.

All values are synthetic and come from a seeded generator. None is a real credential.
"""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from themeloom.llm.secret_features import DICTIONARY, KNOWN_PREFIXES

FINDING_SCHEMA = (
    "struct<path string, before string, value string, after string, is_secret boolean>"
)

SECRET_NAMES = (
    "password DB_PASSWORD passwd token TOKEN access_token api_key apiKey secret client_secret "
    "aws_secret_access_key auth"
).split()
IDENTIFIER_NAMES = (
    "commit sha256 md5 checksum digest etag request_id public_key".split()
)
SETTING_NAMES = "host name Note mode class title date output Subject".split()
EXAMPLE_NAMES = ["dummy_token", "fake password", "example key"]
ASSIGNMENTS = ["=", " = ", ' = "', "='", ": ", '": "']
SECRET_CONTEXT_PREFIXES = [
    "Authorization: Bearer ",
    "postgres://app:",
    "the password is ",
]
PLACEHOLDERS = (
    "changeme your_api_key_here xxxxxxxxxxxxxxxx ******** <password> ${DB_PASSWORD} $SECRET_TOKEN "
    "{{vault_key}} os.environ[ get_token() REDACTED 0000000000000000"
).split()
PROSE_PREFIXES = [
    "",
    "as written in ",
    "and then ",
    "see the file ",
    "we used\n",
    "it ends with ",
]
SUFFIXES = ["", "\n", '"\n', " and so on", '", "next": 1', ";\nreturn"]
PRODUCTION_PATHS = [
    "",
    "web",
    "src/main.py",
    "app/client.js",
    ".env",
    "config/production.yml",
]
BENIGN_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/basic.js",
    "package-lock.json",
]


def generate_seed_findings(
    spark: SparkSession, n_per_category: int = 400, seed: int = 1
) -> DataFrame:
    """Generate typical leaks and false positives as (path, before, value, after, is_secret)."""
    rng = Random(seed)
    findings = [
        finding
        for _ in range(n_per_category)
        for finding in _generate_example_per_category(rng)
    ]
    # Pass the rows as a single literal to avoid starting Python workers on the executors.
    rows = from_json(lit(json.dumps(findings)), f"array<{FINDING_SCHEMA}>")
    return spark.range(0, 1, 1, 1).select(inline(rows))


def _generate_example_per_category(rng: Random) -> Iterator[dict]:
    def random_str(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_assignment(names: Sequence[str]) -> str:
        return rng.choice(PROSE_PREFIXES) + rng.choice(names) + rng.choice(ASSIGNMENTS)

    base62 = string.ascii_letters + string.digits
    digests = [
        random_str("0123456789abcdef", *bounds) for bounds in ((12, 24), (24, 64))
    ]
    # Random values occasionally have few distinct characters and many consecutive repeats.
    digests.append(random_str(random_str("0123456789abcdef", 5, 8), 12, 40))
    digests.append(str(uuid.UUID(int=rng.getrandbits(128))))
    tokens = [*digests, random_str(base62, 10, 48), random_str(base62 + "+/", 16, 64)]
    uppercase_tokens = [value.upper() + random_str("!#$%&*", 0, 3) for value in tokens]
    password = random_str(string.ascii_lowercase, 5, 10).title() + random_str(
        string.digits + "!", 1, 4
    )
    api_key = rng.choice(KNOWN_PREFIXES) + random_str(base62, 16, 60)
    private_key = "-----BEGIN PRIVATE KEY-----\n" + random_str(base62 + "+/", 64, 400)
    words = rng.choices(DICTIONARY, k=rng.randint(1, 4))
    variable_names = [
        "_".join(words),
        "".join(map(str.title, words)) + random_str(string.digits, 0, 1),
    ]
    settings = [
        random_str(string.ascii_lowercase, 6, 12),
        random_str(string.digits + "-", 6, 10),
        password,
    ]

    all_paths = PRODUCTION_PATHS + BENIGN_PATHS
    for is_secret, before, values, paths in [
        (
            True,
            random_assignment(SECRET_NAMES),
            [*tokens, password, api_key],
            all_paths,
        ),
        (
            True,
            random_assignment(SECRET_NAMES),
            [*uppercase_tokens, password],
            PRODUCTION_PATHS,
        ),
        (
            True,
            rng.choice(SECRET_CONTEXT_PREFIXES),
            [*tokens, password],
            PRODUCTION_PATHS,
        ),
        (True, rng.choice(PROSE_PREFIXES), [api_key, api_key, private_key], all_paths),
        (
            True,
            random_assignment(SETTING_NAMES + IDENTIFIER_NAMES),
            [api_key],
            all_paths,
        ),
        (False, random_assignment(SECRET_NAMES), PLACEHOLDERS, all_paths),
        (False, random_assignment(SECRET_NAMES), variable_names, all_paths),
        (False, random_assignment(EXAMPLE_NAMES), tokens, BENIGN_PATHS),
        (False, random_assignment(IDENTIFIER_NAMES), tokens, all_paths),
        (False, random_assignment(SETTING_NAMES), settings + variable_names, all_paths),
        (False, rng.choice(PROSE_PREFIXES), digests + variable_names, all_paths),
    ]:
        yield {
            "path": rng.choice(paths),
            "before": before,
            "value": rng.choice(values),
            "after": rng.choice(SUFFIXES),
            "is_secret": is_secret,
        }
