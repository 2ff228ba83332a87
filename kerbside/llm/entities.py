"""Detect personal data (PII) in text: names, contact details, account numbers and secrets."""

import re
from collections.abc import Iterator
from string import hexdigits
from typing import NamedTuple

from kerbside.llm.name_lists import NAME_POOLS
from kerbside.llm.names import NameDetector, fold_case

# Placeholder for each name in an e-mail address template.
BLANK = "*"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"

# Each group is named after its entity kind and captures the text to replace. The first match wins.
_PATTERNS = (
    r"(?<=://)[^\s:/@]*+:(?P<secret_in_url>[^\s/@]++)@",
    r"(?<![.%+-])[.%+-]*+(?P<email>\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)*\.[^\W\d_]{2,})",
    r"(?i:(?:\w*_)?(?:token|secret|password|passwd|(?:api|access|secret)[_-]?key))"
    r"""["']?[ \t]*+[:=][ \t]*+(?:["']|(?=[A-Za-z_+/.-]*+[0-9]))"""
    r"(?P<secret>[A-Za-z0-9_+/.!#$%&*@-]{7,}[A-Za-z0-9])",
    r"(?:AKIA|gh[pousr]_|sk-|xox[abp]-)(?P<secret_token>[\w-]{16,})",
    r"(?:[Bb]earer|Authorization: Basic) +(?P<secret_bearer>[\w.~+/-]{7,}[\w~+/-])",
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
    rf"(?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?[0-9])",
    rf"(?<!:)(?=[A-Fa-f:]{{0,38}}[0-9])(?P<ipv6>{_HEXTET}(?::{_HEXTET}){{7}}"
    rf"|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})(?![\w:])",
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    r"(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-]|(?<![0-9] )[2-9][0-9]{2} )"
    r"[0-9]{3}[ .-][0-9]{4})(?!-?[0-9])",
    r"\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})"
    r"(?P<phone_abroad>(?:[ .()-]{0,2}[0-9]){7,12})(?![0-9])",
    r"(?<![0-9][.,])(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
)
_ANY_PATTERN = re.compile(rf"(?<!\w)(?:{'|'.join(_PATTERNS)})")
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_-]|AKIA|earer ")

# Private keys are the only multiline entity. A truncated key ends at its last base64 line.
_PRIVATE_KEY_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----\s*+"
    r"((?:[^-]|-(?!----))++(?=-----END)|[A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]{16,})*+)"
)
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

# Entity kinds whose separators are only formatting.
_NUMERIC_KINDS = {"phone", "card", "ssn", "iban"}


class Entity(NamedTuple):
    """A PII entity. Mentions that differ only in case or formatting share the same ``value``."""

    kind: str
    value: str


class Mention(NamedTuple):
    """An occurrence of an entity in a text, with offsets in code points."""

    start: int
    end: int
    entity: Entity


def find_mentions(text: str, detector: NameDetector | None = None) -> list[Mention]:
    """Return non-overlapping mentions in text order. Pass ``detector`` to reuse detected names."""
    detector, mentions = detector or NameDetector(text), []
    spans = {
        (*match.span(1), "secret") for match in _PRIVATE_KEY_PATTERN.finditer(text)
    }
    name_words = (word for word in detector.words if word.value in detector.genders)
    spans |= {(start, end, name_entity(value).kind) for start, end, value in name_words}
    for start, end, kind in sorted(
        {*_find_pattern_spans(text), *spans}, key=_outermost_first_key
    ):
        if not mentions or start >= mentions[-1].end:
            mentions.append(
                Mention(
                    start, end, Entity(kind, _normalise_value(kind, text[start:end]))
                )
            )
    return mentions


def name_entity(value: str) -> Entity:
    """Return the entity for a single word of a name."""
    return Entity("given_name" if value in NAME_POOLS else "name", value)


def split_entity(entity: Entity) -> list[Entity]:
    """Split an e-mail address into a template and its local-part words; leave other kinds whole."""
    if entity.kind != "email":
        return [entity]
    local_part, domain = entity.value.split("@")
    template = Entity("email", f"{_LETTERS_PATTERN.sub(BLANK, local_part)}@{domain}")
    return [template, *map(name_entity, _LETTERS_PATTERN.findall(local_part))]


def is_formatting_char(kind: str, character: str) -> bool:
    """Return whether a character is formatting rather than part of the entity's value."""
    return kind in _NUMERIC_KINDS and not character.isalnum()


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    values = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in values) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _outermost_first_key(span: tuple[int, int, str]) -> tuple:
    return span[0], -span[1], span[2]


def _normalise_value(kind: str, raw_value: str) -> str:
    if kind == "secret" and raw_value.strip(hexdigits):
        return raw_value
    return "".join(
        character
        for character in fold_case(raw_value)
        if not is_formatting_char(kind, character)
    )


def _find_pattern_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield regex-matched spans (not names), searching only lines that pass the prefilter."""
    end = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = text.find("\n", prefilter_match.end()) + 1 or len(text)
        for match in _ANY_PATTERN.finditer(text, start, end):
            kind = match.lastgroup.partition("_")[0]
            if _is_valid_match(
                match.lastgroup, _normalise_value(kind, match[match.lastgroup])
            ):
                yield *match.span(match.lastgroup), kind


def _is_valid_match(group_name: str, value: str) -> bool:
    """Validate card and IBAN checksums (16-digit cards are exempt) and reject plain-word tokens."""
    if group_name == "card":
        return len(value) == 16 or luhn_remainder(value) == 0
    if group_name == "iban":
        return iban_remainder(value) == 1 and "02" <= value[2:4] <= "98"
    is_plain_word = re.fullmatch(r"[A-Za-z][a-z]{,23}(?:[_-][a-z]{,23})*+", value)
    return group_name not in ("secret_token", "secret_bearer") or not is_plain_word
