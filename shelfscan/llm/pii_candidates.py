"""Column expressions that generate candidate PII spans and extract their classifier features.

Patterns are Java regular expressions. Their quantifiers are possessive or bounded and match only from the start
of a run, so that no input causes a stack overflow or quadratic runtime.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    concat,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from shelfscan.functions.columns import switch
from shelfscan.llm.spans import matches

KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidates. ``base`` matches that pass ``is_valid`` bypass the classifier."""

    kind: str
    pattern: str
    base: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| @ | AT )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT )"

GENERATORS = (
    CandidateGenerator(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", base=True
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    # Obfuscated email addresses, IPv6, card numbers within longer runs of digits, and national phone numbers.
    CandidateGenerator(
        "email", rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++"
    ),
    CandidateGenerator(
        "ip", r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone", r"[+(0-9](?<![0-9].)[0-9](?:[ ()./-]{0,2}+[0-9]){5,14}(?![0-9])"
    ),
)

# Prefilter: a text that does not match this pattern has no candidates.
TRIGGERS = r"[0-9@:\[({]| AT "

# Cue words that precede each kind of PII, in English, German, French and Spanish, and cues for non-PII numbers.
CUES = {
    "email": ("mail", "email", "contact", "write to", "kontakt", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "login from", "adresse ip"),
    "card": (
        "card",
        "visa",
        "amex",
        "mastercard",
        "credit",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "tel",
        "phone",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
}
OTHER_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "ticket",
    "tracking",
    "item",
    "ref",
    "id",
    "total",
    "rechnung",
    "bestellung",
    "facture",
    "commande",
    "pedido",
)
UNITS = ("kg", "km", "eur", "usd", "bytes", "ms", "€", "%")

_DATE = r"\A(?:[12][0-9]{3}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-][12][0-9]{3})(?![0-9])"
_OCTETS = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"


def find_candidates(text: Column) -> Column:
    """Return all candidates, which may overlap, as structs of ``generator`` (its index), ``kind`` and ``match``."""

    def run_generator(index: int, generator: CandidateGenerator) -> Column:
        generator_fields = lit(index).alias("generator"), lit(generator.kind).alias(
            "kind"
        )
        return transform(
            matches(text, lit(generator.pattern)),
            lambda match: struct(*generator_fields, match.alias("match")),
        )

    candidates = concat(
        *(run_generator(index, generator) for index, generator in enumerate(GENERATORS))
    )
    return when(text.rlike(TRIGGERS), candidates).otherwise(array())


def is_base(candidate: Column) -> Column:
    """Return whether the candidate comes from a base generator and passes validation."""
    base_indices = [
        index for index, generator in enumerate(GENERATORS) if generator.base
    ]
    return candidate["generator"].isin(base_indices) & is_valid(
        candidate["kind"], candidate["match"]["value"]
    )


def is_valid(kind: Column, value: Column) -> Column:
    """Return whether a base pattern match passes the validation check for its kind."""
    digit_count = length(_extract_digits(value))
    checks = {
        "email": lit(True),
        "ip": value.rlike(_OCTETS),
        "card": digit_count.between(16, 19) & _passes_luhn(value),
        "phone": digit_count.between(8, 15),
    }
    return switch(kind, checks)


def extract_features(candidate: Column) -> Column:
    """Encode a candidate's format and context as an array of integer features."""
    value, before, after = (
        candidate["match"][name] for name in ("value", "before", "after")
    )
    group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda group: length(group)
    )
    features = [
        *(candidate["generator"] == index for index in range(len(GENERATORS))),
        length(value),
        length(_extract_digits(value)),
        size(group_lengths),
        array_max(group_lengths),
        get(group_lengths, 0),
        try_element_at(group_lengths, lit(-1)),
        F.ascii(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in (r"\.", ":", "::", r"[\[({]")
        ),
        value.rlike(_DATE),
        value.rlike(_OCTETS),
        _passes_luhn(value),
        switch(
            candidate["kind"],
            {kind: _ends_with_cue(before, cues) for kind, cues in CUES.items()},
        ),
        _ends_with_cue(before, OTHER_CUES),
        after.rlike(rf"(?i)\A ?(?:{'|'.join(UNITS)})(?![\p{{L}}%])"),
        before.rlike(r"[\p{L}\p{N}_=]\z") | after.rlike(r"\A[\p{L}\p{N}_]"),
    ]
    return array(*(zeroifnull(feature.cast("int")) for feature in features))


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a string of digits."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 0, digit).otherwise(doubled[digit]),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _passes_luhn(value: Column) -> Column:
    return when(
        length(_extract_digits(value)).between(13, 19),
        luhn_sum(_extract_digits(value)) % 10 == 0,
    ).otherwise(False)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _ends_with_cue(before: Column, cues: tuple[str, ...]) -> Column:
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})[^0-9\n]{{0,16}}\z"
    )
