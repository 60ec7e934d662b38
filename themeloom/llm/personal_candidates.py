"""PII candidate span extraction and the labeling functions that vote on the candidates."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 60
CONTEXT_WORDS = 3
WORD = re.compile(r"[^\W\d_]+")
NOT_DIGIT = re.compile(r"[^0-9]")
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given names, street and institution name suffixes, major email providers,
# and the number prefixes of major card networks.
GIVEN_NAMES = _word_set(
    "ahmed alice ana andrea andreas anna antonio barbara carlos carmen catherine charles claire "
    "daniel david elena elizabeth emily emma fatima francisco hans isabel isabelle james javier "
    "jane jean jennifer jessica john josé joseph juan julia karen klaus laura linda lucas luis "
    "manuel maria maría marie mark mary michael michel mohammed monika nathalie nicolas olivia "
    "patricia paul peter philippe pierre priya richard robert sabine sarah sophie stefan susan "
    "thomas ursula wei william wolfgang"
)
STREET_WORDS = _word_set(
    "ave avenue blvd boulevard court drive lane place road square street way"
)
INSTITUTION_WORDS = _word_set(
    "airport bank college company foundation hospital hotel inc institute license ltd museum "
    "park public school station university"
)
MAIL_PROVIDERS = _word_set(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
)
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
# Context words that typically precede a non-personal number or name.
IMPERSONAL_CUES = _word_set(
    "build chapter invoice isbn item model order part published reference release released "
    "serial sku ticket timestamp tracking version"
)


def _digits(value: str) -> str:
    return NOT_DIGIT.sub("", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits in `value` pass the Luhn checksum."""
    digits = list(map(int, reversed(_digits(value))))
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_card(value: str) -> bool:
    return 14 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost mailbox@domain spans. Scanning from each @ stays linear on long words."""
    min_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _make_span_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a function yielding the spans of `pattern`, or of its capture group if it has one."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def _always_false(_: str) -> bool:
    return False


def _has_card_prefix(value: str) -> bool:
    return value.startswith(CARD_PREFIXES)


def _has_mail_provider(value: str) -> bool:
    return not MAIL_PROVIDERS.isdisjoint(WORD.findall(value.lower()))


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `trigger` is a regex prefilter applied to whole batches; `find` runs only on matching texts.
    For base kinds, matches that pass `well_formed` are always PII and the rest are discarded.
    """

    name: str
    trigger: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    cues: frozenset[str]
    well_formed: Callable[[str], object] = _always_false
    listed: Callable[[str], bool] = _always_false
    is_base: bool = False


MAIL_CUES = _word_set("contact email mail reach write")
CARD_CUES = _word_set(
    "account amex card carte credit debit iban karte konto mastercard tarjeta visa"
)
PHONE_CUES = _word_set(
    "call cell fax mobile phone reach tel telefon teléfono téléphone whatsapp"
)

PII_KINDS = [
    PiiKind(
        "email",
        "@",
        _find_email_spans,
        MAIL_CUES,
        bool,
        _has_mail_provider,
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        _make_span_finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _word_set("address client ip login visitor"),
        _is_ip,
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9]([ -]?[0-9]){13}",
        _make_span_finder(r"[0-9](?:[ -]?[0-9])+"),
        CARD_CUES,
        _is_card,
        _has_card_prefix,
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9]",
        _make_span_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        PHONE_CUES,
        lambda value: 10 <= len(_digits(value)) <= 15,
        is_base=True,
    ),
    PiiKind(
        "masked_email",
        r"[\[(]at[\])]",
        _make_span_finder(
            r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63})+"
        ),
        MAIL_CUES,
        bool,
        _has_mail_provider,
    ),
    PiiKind(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        _make_span_finder(
            r"(?<![\w+.-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])?\d{3,4}[ .-]\d{4}(?![\w-])"
        ),
        PHONE_CUES,
        re.compile(r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}").fullmatch,
    ),
    PiiKind(
        "account",
        r"[0-9]([ -]?[0-9]){11}",
        _make_span_finder(r"\b(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"),
        CARD_CUES,
        lambda value: len(_digits(value)) == 16,
        _has_card_prefix,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        _make_span_finder(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
        ),
        CARD_CUES,
        _is_iban,
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-?[0-9]{2}-?[0-9]{4}",
        _make_span_finder(r"\b[0-9]{3}-?[0-9]{2}-?[0-9]{4}\b"),
        _word_set("insurance passport security ssn taxpayer"),
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}").fullmatch,
    ),
    PiiKind(
        "birth_date",
        r"[0-9][./-][0-9]{1,2}[./-][0-9]",
        _make_span_finder(
            r"\b(?:\d{1,2}[./]\d{1,2}[./](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)\b"
        ),
        _word_set("birth birthday born dob geboren nacida nacido né née"),
    ),
    PiiKind(
        "address",
        f"[0-9] {CAPITALISED} [A-Z]",
        _make_span_finder(rf"\b[0-9]{{1,5}}(?: {CAPITALISED}){{2,4}}\b"),
        _word_set("address home live lives living moved resides"),
        listed=lambda value: value.split()[-1].lower() in STREET_WORDS,
    ),
    PiiKind(
        "name",
        f"{CAPITALISED} {CAPITALISED}",
        _make_span_finder(rf"\b(?=({CAPITALISED} {CAPITALISED})\b)"),
        _word_set(
            "dear dr frau herr madame monsieur mr mrs ms name named señor señora signed"
        ),
        listed=lambda value: value.split()[0].lower() in GIVEN_NAMES,
    ),
]


@dataclass(frozen=True)
class Mention:
    """A matched value and its lowercased context words, the only input to classification."""

    kind: PiiKind
    value: str
    before: tuple[str, ...]
    after: tuple[str, ...]

    def votes(self) -> list[int]:
        """Return 1 for each labeling function that votes and 0 for each that abstains."""
        return [int(bool(labeler.applies(self))) for labeler in LABELING_FUNCTIONS]


@dataclass(frozen=True)
class LabelingFunction:
    """A labeling rule with its prior vote rates on PII and non-PII candidates.

    It votes for PII if `on_personal` exceeds `on_other`, and against it otherwise.
    """

    name: str
    on_personal: float
    on_other: float
    applies: Callable[[Mention], object]


def _is_place_name(mention: Mention) -> bool:
    words = {*mention.value.lower().split(), *mention.after[:1]}
    return mention.kind.name == "name" and bool(
        words & INSTITUTION_WORDS or words & STREET_WORDS
    )


LABELING_FUNCTIONS = [
    LabelingFunction("strict_pattern", 0.6, 0.1, lambda m: m.kind.well_formed(m.value)),
    LabelingFunction("personal_gazetteer", 0.3, 0.02, lambda m: m.kind.listed(m.value)),
    LabelingFunction("place_gazetteer", 0.005, 0.1, _is_place_name),
    LabelingFunction(
        "personal_context", 0.35, 0.02, lambda m: m.kind.cues.intersection(m.before)
    ),
    LabelingFunction(
        "impersonal_context", 0.005, 0.2, lambda m: IMPERSONAL_CUES & {*m.before[-2:]}
    ),
]


def candidates(texts: pa.Array) -> list[list[tuple[int, int, Mention]]]:
    """Return each text's PII candidates as (start, end, mention) tuples, in `PII_KINDS` order."""
    spans_by_row: list[list] = [[] for _ in range(len(texts))]
    for kind in PII_KINDS:
        for row in np.flatnonzero(pc.match_substring_regex(texts, kind.trigger)):
            text = texts[row].as_py()
            for start, end in kind.find(text):
                if not kind.is_base or kind.well_formed(text[start:end]):
                    spans_by_row[row].append(
                        (start, end, _build_mention(kind, text, start, end))
                    )
    return spans_by_row


def _build_mention(kind: PiiKind, text: str, start: int, end: int) -> Mention:
    before = WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[
        -CONTEXT_WORDS:
    ]
    after = WORD.findall(text[end : end + CONTEXT_CHARS].lower())[:CONTEXT_WORDS]
    return Mention(kind, text[start:end], tuple(before), tuple(after))
