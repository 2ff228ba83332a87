"""Generate keyed surrogates for PII that preserve type, format, script and gender.

A value is a sequence of symbols, each from a matching alphabet such as digits, Greek vowels or
female names. The key defines a cyclic permutation of all sequences in that format, and the
surrogate is the value's successor. No value maps to itself, and surrogates are unique within a
draw. The exception is unlisted given names, which may collide and rely on the collision check.
"""

import hmac
import unicodedata
from collections.abc import Sequence
from hashlib import shake_256
from math import prod
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

from kerbside.llm.entities import (
    BLANK,
    Entity,
    iban_remainder,
    is_formatting_char,
    luhn_remainder,
)
from kerbside.llm.name_lists import NAME_POOLS, FALLBACK_NAMES

# Vowels and consonants by script. Substituting within a class keeps names pronounceable.
_PHONETIC_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü",
    "çñ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Slavic and Greek surname suffixes that indicate gender.
_GENDERED_ENDINGS = """
    ov ova ev eva ski ska sky skaya ов ова ев ева ин ина ский ская ος ου ης ας
    """.split()

_OCTETS = [
    [str(n) for n in range(256) if len(str(n)) == length] for length in (1, 2, 3)
]
_FEISTEL_ROUNDS = 10

# Longer values are replaced in chunks of this many symbols, each keyed by all preceding chunks.
_CHUNK_SIZE = 128


def surrogate(
    entity: Entity, key: bytes, draw: int = 0, gender: str | None = None
) -> str:
    """Generate a surrogate value for an entity. Each ``draw`` gives an independent candidate.

    A name with a ``gender`` gets one fallback given name on the first draw and two on the second.
    Later draws combine a fallback name with a synthetic second part unique to the entity.
    """
    kind, value = entity
    cycle_key = hmac.digest(key, f"surrogate {kind} {draw}".encode(), "sha256")

    def replace_span(
        start: int, end: int, char_classes: Sequence[str] = (digits, *_PHONETIC_CLASSES)
    ) -> str:
        alphabets = [
            _get_alphabet(character, char_classes) for character in value[start:end]
        ]
        return (
            value[:start]
            + "".join(_next_sequence(value[start:end], alphabets, cycle_key))
            + value[end:]
        )

    match kind:
        case "given_name":
            return _next_sequence([value], [NAME_POOLS[value]], cycle_key)[0]
        case "name" if pool := FALLBACK_NAMES.get(
            (_get_script(value[0]).lower(), gender)
        ):
            first, second = hmac.digest(cycle_key, value.encode(), "sha256")[:2]
            extra_parts = [
                [],
                [pool[second % len(pool)]],
                [surrogate(entity, key, draw)],
            ]
            separator = "" if _get_script(value[0]) == "CJK" else "-"
            return separator.join([pool[first % len(pool)], *extra_parts[min(draw, 2)]])
        case "name":
            suffixes = filter(value[2:].endswith, _GENDERED_ENDINGS)
            suffix_length = max(
                map(len, suffixes), default=len(value) > 2 and value.islower()
            )
            candidate = replace_span(0, len(value) - suffix_length)
            return (
                surrogate(Entity(kind, candidate), key, draw)
                if candidate in NAME_POOLS
                else candidate
            )
        case "email":
            return replace_span(0, value.rindex("."))
        case "phone":
            alphabets = [
                "0" if value[0] == "0" else digits[1:],
                *[digits] * len(value[1:]),
            ]
            return "".join(_next_sequence(value, alphabets, cycle_key))
        case "card":
            body = replace_span(1, len(value) - 1)[:-1]
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            account = replace_span(4, len(value), (digits, ascii_lowercase))[4:]
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4":
            octets = value.split(".")
            return ".".join(
                _next_sequence(
                    octets, [_OCTETS[len(octet) - 1] for octet in octets], cycle_key
                )
            )
        case _ if not value.strip(hexdigits + ":"):
            return replace_span(0, len(value), (digits, "abcdef"))
        case _:
            letters = ascii_lowercase[:6], ascii_lowercase[6:], ascii_uppercase[:6]
            return replace_span(0, len(value), (digits, *letters, ascii_uppercase[6:]))


def join_surrogate_parts(values: Sequence[str]) -> str:
    """Assemble an entity's surrogate from the surrogates of its ``split_entity`` parts."""
    template, *names = values
    segments = template.split(BLANK, len(names))
    return "".join(segment + name for segment, name in zip(segments, [*names, ""]))


def apply_mention_format(mention: str, kind: str, value: str) -> str:
    """Apply the separators and casing of the original ``mention`` to a surrogate ``value``."""
    if kind.endswith("name") and (mention.istitle() or len(value) != len(mention)):
        return value.upper() if mention.isupper() else value.title()
    if kind == "email" and len(value) != len(mention):
        return value.upper() if mention.isupper() else value
    symbols = iter(value)
    formatted = (
        old if is_formatting_char(kind, old) else next(symbols) for old in mention
    )
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(mention, formatted)
    )


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _get_alphabet(character: str, char_classes: Sequence[str]) -> str:
    """Return a character's class, falling back to nearby letters in its script, then to itself."""
    for char_class in char_classes:
        if character in char_class:
            return char_class

    def get_eligible_script(letter: str) -> str | None:
        is_case_stable = letter.isalpha() and letter.upper().lower() == letter
        is_eligible = is_case_stable and not any(
            letter in char_class for char_class in char_classes
        )
        return _get_script(letter) if is_eligible else None

    if not (script := get_eligible_script(character)):
        return character
    block_start = ord(character) // 128 * 128
    neighbours = map(chr, range(block_start, block_start + 128))
    return "".join(
        letter for letter in neighbours if get_eligible_script(letter) == script
    )


def _next_sequence(
    symbols: Sequence[str], alphabets: Sequence[Sequence[str]], cycle_key: bytes
) -> list[str]:
    """Return the successor of ``symbols`` in a keyed order of all sequences over ``alphabets``."""
    successor = []
    for start in range(0, len(symbols), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        successor += _next_chunk(symbols[chunk], alphabets[chunk], cycle_key)
        cycle_key = hmac.digest(cycle_key, "".join(symbols[chunk]).encode(), "sha256")
    return successor


def _next_chunk(
    symbols: Sequence[str], alphabets: Sequence[Sequence[str]], cycle_key: bytes
) -> list:
    size, rank = prod(map(len, alphabets)), 0
    for symbol, alphabet in zip(symbols, alphabets):
        rank = rank * len(alphabet) + alphabet.index(symbol)
    subkey = hmac.digest(
        cycle_key, " ".join(alphabet[0] for alphabet in alphabets).encode(), "sha256"
    )
    rounds = range(_FEISTEL_ROUNDS)
    rank = _permute(
        (_permute(rank, size, subkey, rounds) + 1) % size, size, subkey, rounds[::-1]
    )
    successor = []
    for alphabet in reversed(alphabets):
        rank, index = divmod(rank, len(alphabet))
        successor.append(alphabet[index])
    return successor[::-1]


def _permute(value: int, size: int, key: bytes, rounds: range) -> int:
    """Apply a Feistel permutation over ``range(size)``. Reverse ``rounds`` to invert it.

    Uses cycle walking: repeats until the result is in range (Black and Rogaway, 2002).
    """
    n_bits = size.bit_length()
    widths = (n_bits // 2, n_bits - n_bits // 2)
    n_bytes = n_bits // 16 + 1
    while True:
        halves = list(divmod(value, 1 << widths[1]))
        for round_index in rounds:
            side = round_index % 2
            round_hash = shake_256(
                key + bytes([round_index]) + halves[1 - side].to_bytes(n_bytes)
            )
            halves[side] ^= int.from_bytes(round_hash.digest(n_bytes)) % (
                1 << widths[side]
            )
        if (value := halves[0] << widths[1] | halves[1]) < size:
            return value
