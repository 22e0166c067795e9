"""Replace PII (personal numbers, dates and email addresses) with keyed, format-preserving pseudonyms."""

import calendar
import hashlib
import math
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import split_batches_by_size
from ordermart.llm.columns import PASSTHROUGH_COLUMN, pack_columns, unpack_columns

# A replaceable part of a value: (start, end, allowed values).
Field = tuple[int, int, Sequence[str]]

_FEISTEL_ROUNDS = 10
_MONTH_NAMES = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    text: n
    for n, name in enumerate(_MONTH_NAMES, 1)
    for text in (str(n), f"{n:02}", name, name[:3])
}
_MONTH_NAME = "(?:" + "|".join(filter(str.isalpha, _MONTH_NUMBERS)) + ")"


def _group_by_width(values: Iterable[str]) -> dict[int, list[str]]:
    return {
        width: list(group)
        for width, group in groupby(sorted(dict.fromkeys(values), key=len), len)
    }


_OCTETS = _group_by_width(map(str, range(256)))
_YEARS = _group_by_width(map(str, range(1900, 2100)))
_MONTHS = _group_by_width(_MONTH_NUMBERS)
_DAYS = _group_by_width(
    text for day in range(1, 32) for text in (str(day), f"{day:02}")
)
_DAYS_BEYOND_MONTHS = _group_by_width(map(str, range(13, 32)))


def _character_fields(value: str, *alphabets: str) -> list[Field]:
    return [
        (index, index + 1, choices)
        for index, char in enumerate(value)
        for choices in alphabets
        if char in choices
    ]


def _email_fields(value: str) -> list[Field]:
    return _character_fields(
        value.partition("@")[0],
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
    )


def _iban_fields(value: str) -> list[Field]:
    compact = value.replace(" ", "")
    number = int(
        "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    )
    return _character_fields(value, string.digits) if number % 97 == 1 else []


def _card_fields(value: str) -> list[Field]:
    """Return the fields of a Luhn-valid card number, preserving the first digit, which identifies the network."""
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return _character_fields(value, string.digits)[1:] if checksum % 10 == 0 else []


def _ssn_fields(value: str) -> list[Field]:
    area, group, serial = map(int, value.split("-"))
    return (
        _character_fields(value, string.digits)
        if 0 < area < 900 and area != 666 and group and serial
        else []
    )


def _phone_fields(value: str) -> list[Field]:
    """Return a phone number's fields, preserving the country code. North American area codes still start with 2-9."""
    digits = _character_fields(value, string.digits)
    if value[0] == "+" and (value[1] != "1" or len(digits) != 11):
        return digits[3:]
    (start, end, _), *rest = digits[-10:]
    if value[start] in "01":
        return rest if value[0] == "+" else []
    return [(start, end, string.digits[2:]), *rest]


def _ip_address_fields(value: str) -> list[Field]:
    fields = [
        (*octet.span(), _OCTETS[len(octet[0])]) for octet in re.finditer(r"\d+", value)
    ]
    return (
        fields
        if all(value[start:end] in choices for start, end, choices in fields)
        else []
    )


def _date_fields(value: str) -> list[Field]:
    """Return fields in year, month, day order for every format, so common formats of a date map consistently.

    Each field keeps its width. Slash-separated dates are parsed month first, unless the first number can only be a
    day, in which case its replacement also stays above 12.
    """
    first, second, third = re.finditer(r"\w+", value)
    if value[:4].isdigit():
        parts = {first: _YEARS, second: _MONTHS, third: _DAYS}
    elif "." in value or second[0].isalpha():
        parts = {third: _YEARS, second: _MONTHS, first: _DAYS}
    elif first[0] in _MONTH_NUMBERS:
        parts = {third: _YEARS, first: _MONTHS, second: _DAYS}
    else:
        parts = {third: _YEARS, second: _MONTHS, first: _DAYS_BEYOND_MONTHS}
    fields = [
        (*part.span(), choices.get(len(part[0]), [])) for part, choices in parts.items()
    ]
    if not all(value[start:end] in choices for start, end, choices in fields):
        return []
    year, month, day = (part[0] for part in parts)
    return (
        fields
        if int(day) <= calendar.monthrange(int(year), _MONTH_NUMBERS[month])[1]
        else []
    )


# Maps each PII kind to its regex and a parser that returns the fields of a valid value, or an empty list otherwise.
# A pseudonym matches the same regex as the original, so the same spans are detected in the pseudonymized text.
PII_FORMATS = {
    "email": (
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _email_fields,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _iban_fields,
    ),
    "card": (r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _card_fields),
    "ssn": (r"\d{3}-\d\d-\d{4}", _ssn_fields),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        _phone_fields,
    ),
    "ip": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _ip_address_fields),
    "date": (
        r"\d{4}(?:-\d\d-|/\d\d/)\d\d|"
        rf"(?:(?<!\d\.)\d\d?\.\d\d?\.|\d\d?/\d\d?/|\d\d? {_MONTH_NAME} |{_MONTH_NAME} \d\d?, )\d{{4}}",
        _date_fields,
    ),
}
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
_CANDIDATE_PATTERN = re.compile(
    rf"(?:(?<![A-Za-z0-9])|(?=[+(]))(?:{_PII_PATTERN})(?!\d)", re.ASCII
)


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    reverse: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each ``text`` with valid ``PII_FORMATS`` values replaced, plus their ``spans`` as code point offsets.

    A Feistel network keyed by ``key`` orders all values of a format in a secret cycle, and each value is replaced by
    the next valid one. Pseudonyms therefore preserve length, punctuation and checksum validity, never collide, and are
    consistent across documents without a lookup table. Set ``reverse`` with the same key to restore the text. Email
    domains are preserved. Values that fail validation, such as 30 February, are left unchanged.

    A value is detected even if an invalid match overlaps it, e.g. when a year precedes a card number. If its pseudonym
    would make that match valid, the next pseudonym is used for that occurrence, so the text can still be restored.

    Null and empty texts are returned unchanged with no spans; long texts are not truncated. Rows are processed
    independently without a shuffle, so null ids and duplicate rows are preserved, and empty input returns an empty
    result. Other columns are dropped unless listed in ``carry``.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    empty_spans = (
        F.array()
        .cast("array<struct<kind: string, start: long, end: long>>")
        .alias("spans")
    )
    texts = docs.select(
        pack_columns(carry),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        empty_spans,
    )
    rewrite = partial(
        _rewrite, key=hashlib.sha256(key).digest(), step=-1 if reverse else 1
    )
    return unpack_columns(texts.mapInArrow(rewrite, texts.schema))


def _rewrite(
    batches: Iterator[pa.RecordBatch], key: bytes, step: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        texts = batch["text"].to_pylist()
        spans = [[] for _ in range(len(batch))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], "[0-9@]")
        ).to_pylist():
            if matches := list(_find_valid_matches(texts[row])):
                texts[row] = _replace_with_pseudonyms(
                    texts[row], matches[::step], key, step
                )
                spans[row] = [(match.lastgroup, *match.span()) for match, _ in matches]
        yield pa.record_batch(
            [batch[PASSTHROUGH_COLUMN], texts, spans], schema=batch.schema
        )


def _find_valid_matches(text: str) -> Iterator[tuple[re.Match, list[re.Match]]]:
    """Yield each valid match with its overlapping invalid matches. If validation fails, try a shorter or later one."""
    match, invalid_matches = _CANDIDATE_PATTERN.search(text), []
    while match:
        start, end = match.span()
        invalid_matches = [other for other in invalid_matches if other.end() > start]
        if _parse_fields(match.lastgroup, match[0]):
            yield match, invalid_matches
            match = _CANDIDATE_PATTERN.search(text, end)
        else:
            invalid_matches.append(match)
            match = _CANDIDATE_PATTERN.match(
                text, start, text.rfind(" ", start, end)
            ) or _CANDIDATE_PATTERN.search(text, start + 1)


def _replace_with_pseudonyms(
    text: str, matches: Sequence[tuple[re.Match, list[re.Match]]], key: bytes, step: int
) -> str:
    """Replace each match with the first pseudonym that does not make an overlapping invalid match valid."""
    characters = list(text)
    for match, invalid_matches in matches:
        for pseudonym in _iter_pseudonyms(
            match.lastgroup, match[0], key + match.lastgroup.encode(), step
        ):
            characters[match.start() : match.end()] = pseudonym
            if not any(
                _parse_fields(
                    other.lastgroup, "".join(characters[slice(*other.span())])
                )
                for other in invalid_matches
            ):
                break
    return "".join(characters)


def _parse_fields(kind: str, value: str) -> list[Field]:
    return PII_FORMATS[kind][1](value)


def _iter_pseudonyms(kind: str, value: str, key: bytes, step: int) -> Iterator[str]:
    """Yield the valid successors of a valid ``value`` in its cycle, encoding its fields as one mixed-radix integer."""
    fields = _parse_fields(kind, value)
    number = 0
    domain_size = 1
    for start, end, choices in fields:
        number = number * len(choices) + choices.index(value[start:end])
        domain_size = domain_size * len(choices)
    position = feistel_permute(number, domain_size, key)
    characters = list(value)
    while True:
        position = (position + step) % domain_size
        number = feistel_permute(position, domain_size, key, inverse=True)
        for start, end, choices in reversed(fields):
            number, choice_index = divmod(number, len(choices))
            characters[start:end] = choices[choice_index]
        if _parse_fields(kind, candidate := "".join(characters)):
            yield candidate


def feistel_permute(
    number: int, domain_size: int, key: bytes, inverse: bool = False
) -> int:
    """Apply a keyed permutation of ``range(domain_size)``, cycle walking over a square domain until back in range."""
    modulus = math.isqrt(domain_size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        digest = hashlib.shake_256(
            key + f"/{domain_size}/{round_index}/{half}".encode()
        ).digest(modulus.bit_length() // 8 + 16)
        return int.from_bytes(digest)

    while True:
        left, right = divmod(number, modulus)
        if inverse:
            for round_index in reversed(range(_FEISTEL_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_FEISTEL_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        if (number := left * modulus + right) < domain_size:
            return number
