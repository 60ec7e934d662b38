"""Candidate patterns and feature extraction for the secret scanner's random forest."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    translate,
)

PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]++"
    r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{1,64}:)[^\s/@]{3,128}+(?=@)"
ASSIGNED_VALUE = r"""(?<=[=:] ?["']?)[^\s"'`,;=:/][^\s"'`,;]{5,}+"""
OPAQUE_TOKEN = (
    r"(?<![_+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d|[\w+/-]*?[a-z][A-Z]|AKIA)"
    r"[\w+/-]++(?:\.[\w-]{10,}+){0,2}={0,2}"
)
CANDIDATE = (
    f"(?<![A-Za-z0-9])(?:{PRIVATE_KEY}|{URL_PASSWORD}|{ASSIGNED_VALUE}|{OPAQUE_TOKEN})"
)

# Prefixes of JWTs and of credentials issued by well-known public services.
KNOWN_PREFIXES = "AKIA AIza eyJ ghp_ gho_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
# Words that are common in placeholders, identifiers and settings.
DICTIONARY = (
    "access account address admin api application auth base build cache change client code config "
    "connection content controller data default demo dummy enabled environ env error example "
    "factory false field file get handler here host http index input insert internal json key "
    "local manager message model module name none null object option param pass placeholder "
    "process production provider public read redacted replace request required response sample "
    "secret server service session setting source string system test text todo token true type "
    "undefined update user util value version word your"
).split()
# Context keywords for credentials, non-secret identifiers and example values, respectively.
SECRET_WORDS = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
IDENTIFIER_WORDS = (
    r"sha\d*|md5|hash|checksum|digest|commit|etag|uuid|id|integrity|public_key"
)
EXAMPLE_WORDS = "example|sample|dummy|fake|mock|placeholder"
# Path patterns for config files, and for files not expected to contain live credentials.
CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.ini|\.properties|\.pem"
)
LOW_RISK_PATH_PATTERN = (
    r"(?<![a-z])(?:tests?|spec|fixtures?|examples?|samples?|docs?|lock)(?![a-z])"
)

ALPHANUMERIC = string.ascii_lowercase + string.ascii_uppercase + string.digits
CHARACTER_CLASSES = "a" * 26 + "A" * 26 + "9" * 10
CONTEXT_CHARS = 48


def extract_finding_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build an `array<double>` of features from a candidate's value, context and path."""
    value, before, after, path = (
        coalesce(col, lit("")) for col in (value, before, after, path)
    )
    before, path = lower(right(before, lit(CONTEXT_CHARS))), lower(path)
    context = concat(before, lit(" "), lower(left(after, lit(CONTEXT_CHARS))))
    length = greatest(F.length(value), lit(1))
    classes = translate(value, ALPHANUMERIC, CHARACTER_CLASSES)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?:{keywords})(?: is)?[\s\"'=:>-]*\z")

    features = [
        length,
        regexp_count(classes, lit("a+|A+|9+|[^aA9]+")) / length,
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[0-9a-fA-F-]"),
        match_ratio(f"(?i){'|'.join(DICTIONARY)}"),
        value.rlike(rf"\A(?:-----BEGIN|{'|'.join(KNOWN_PREFIXES)})"),
        value.rlike(r"\A[$<{%]|[\[(]"),
        path.rlike(CONFIG_PATH_PATTERN),
        path.rlike(LOW_RISK_PATH_PATTERN),
        is_preceded_by(SECRET_WORDS) | before.rlike(r"://[^\s/:@]+:\z"),
        is_preceded_by(f"(?<![a-z])(?:{IDENTIFIER_WORDS})"),
        context.rlike(rf"(?<![a-z.@])(?:{EXAMPLE_WORDS})(?!\.?[a-z])"),
    ]
    return array(*(feature.cast("double") for feature in features))
