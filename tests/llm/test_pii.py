"""Test PII detection and surrogates. All names, numbers, addresses and credentials are synthetic."""

import re
import unicodedata
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.entities import Entity, find_mentions, iban_remainder, luhn_remainder
from kerbside.llm.name_lists import GIVEN_NAMES, FALLBACK_NAMES
from kerbside.llm.pii import replace_personal_data
from kerbside.llm.surrogates import apply_mention_format, surrogate
from tests.llm.support import (
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

KEY = b"made up for the tests"

KEY_BLOCK = "-----BEGIN RSA PRIVATE KEY-----\n{}-----END RSA PRIVATE KEY-----"

PII_CASES = [
    ("mail <{}>.", "Jo.Doe+7@Mail.example.org", "email"),
    ("{}###", "ñandú.34@пример.com", "email"),
    ("call +1 {}!", "(017) 555-0113", "phone"),
    ("tel. +44{}", " 20 7946 0958", "phone"),
    ("card {},", "4111 1111 1111 1111", "card"),
    ("{}", "378282246310005", "card"),
    ("to {} today", "GB82 WEST 1234 5698 7654 32", "iban"),
    ("SSN {}", "123-45-6789", "ssn"),
    ("from {}.", "192.0.2.17", "ipv4"),
    ("[{}]", "2001:db8::8a2e:370:7334", "ipv6"),
    ('token = "{}"', "0123456789abcdef0123456789abcdef", "secret"),
    ("DB_PASSWORD={}", "Not-A-Real-Pass1", "secret"),
    ("ghp_{}", "madeUpMadeUpMadeUp0123", "secret"),
    ("call {} now", "555 123 4567", "phone"),
    ("Authorization: Bearer {}.", "eyMadeUp.eyMadeUp0.not-real_1", "secret"),
    ("postgres://app:{}@db.example.org/main", "notReal", "secret"),
    (KEY_BLOCK, "MadeUp+ForTheTests/0123456789\nNotAKeyAtAll==\n", "secret"),
]

PERSON_NAME_CASES = {
    "Kevin Smith met Aisha Okafor and Wei Zhang": "Kevin Smith Aisha Okafor Wei Zhang",
    "Maria Fernanda Garcia Lopez de la Vega Ruiz": "Maria Fernanda Garcia Lopez Vega Ruiz",
    "JOHN SMITH": "JOHN SMITH",
    "sent by NGOZI ADEYEMI today": "NGOZI ADEYEMI",
    "da kam der Emre Yilmaz": "Emre Yilmaz",
    "Smith, John": "Smith John",
    "Peter van der Berg": "Peter Berg",
    "Yesterday Sinéad K. O'Brien-McKay's dog ran. Later Tom Roe, later.": (
        "Sinéad O'Brien-McKay Tom Roe"
    ),
    "Hello, my name is Zadie.": "Zadie",
    "Всеволод Зарубов пришёл": "Всеволод Зарубов",
    "王小明": "王 小明",
    "我昨天见了李娜女士和张先生。": "李 娜 张",
    "山田太郎さんと森川さん、ジョン・スミス": "山田 太郎 森川 ジョン スミス",
    "김민준 씨": "김민준",
    "قال محمد الفارسي": "محمد الفارسي",
    "وصل فهد بن ناصر": "فهد ناصر",
}

NON_PII_TEXT = """Licensed under the Apache License, Version 2.0. On 2026-05-08 at 12:30:45 the General
Public paid 1,234,567.89 for order 1234567890123 of build 1.2.3.4.5; pi is 3.1415926535897932.
The secret: patience. Anna wrote std::vector. Peter Peter. 300.1.2.3 +5 and 100 200 3000.
Dear Customer, this is under CC BY-NC 4.0, said the New York office."""


def shape(text: str) -> list[str]:
    """Return the Unicode category and script of each character."""
    return [unicodedata.category(c) + unicodedata.name(c, "?").split()[0] for c in text]


def collect_redacted_texts(spark, texts, key=KEY):
    redacted_df = replace_personal_data(table(spark, list(enumerate(texts))), key)
    return [text for _, text in collect_rows(redacted_df, "doc_id", "text")]


@pytest.mark.parametrize("context, written, kind", PII_CASES)
def test_surrogate_preserves_type_and_format(context, written, kind):
    text = context.format(written)
    [(start, end, entity)] = find_mentions(text)
    assert (text[start:end], entity.kind) == (written, kind)

    replacement = apply_mention_format(written, kind, surrogate(entity, KEY))

    assert replacement != written and shape(replacement) == shape(written)
    assert [
        mention.entity.kind for mention in find_mentions(context.format(replacement))
    ] == [kind]
    assert surrogate(entity, KEY) != surrogate(entity, b"another key")


def test_non_pii_text_has_no_mentions():
    assert find_mentions(NON_PII_TEXT) == []


@given(st.text("aZé@.:=-+( )0123456789\nİßςД中"), st.sampled_from(PII_CASES))
def test_replacement_handles_arbitrary_surrounding_text(noise, pii_case):
    text = f"Dr. {noise}{pii_case[0].format(pii_case[1])}{noise}"
    for start, end, entity in find_mentions(text):
        assert apply_mention_format(
            text[start:end], entity.kind, surrogate(entity, KEY)
        )


def test_surrogate_preserves_checksum_validity():
    for number in ("4111111111111111", "4111111111111112"):
        replacement = surrogate(Entity("card", number), KEY)
        assert replacement[0] == "4" and luhn_remainder(replacement) == luhn_remainder(
            number
        )
    assert iban_remainder(surrogate(Entity("iban", "gb82west12345698765432"), KEY)) == 1


@pytest.mark.parametrize("pool", GIVEN_NAMES.values(), ids=map("-".join, GIVEN_NAMES))
def test_given_names_are_permuted_within_script_and_gender(pool):
    replacements = [surrogate(Entity("given_name", name), KEY) for name in pool]
    assert sorted(replacements) == sorted(pool)
    assert all(old != new for old, new in zip(pool, replacements))


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    first, second, third = collect_redacted_texts(
        spark,
        [
            "Dear Maria Quillon, call (017) 555-0113. QUILLON thanks you.",
            "Ms. Quillon has 017.555.0113.",
            "Ольга Зарубова и Иван Зарубов",
        ],
    )
    given_name, surname, *phone, uppercase_surname = re.fullmatch(
        r"Dear (\w+) (\w+), call \((\d+)\) (\d+)-(\d+)\. (\w+) thanks you\.", first
    ).groups()
    assert given_name.lower() in set(GIVEN_NAMES["latin", "female"]) - {"maria"}
    assert surname != "Quillon" and uppercase_surname == surname.upper()
    assert second == f"Ms. {surname} has {'.'.join(phone)}."
    female_name, female_surname, _, male_name, male_surname = third.lower().split()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        female_surname == male_surname + "а"
        and male_surname.endswith("ов")
        and male_surname != "зарубов"
    )


def test_collisions_are_retried_and_never_merge_entities(spark):
    # These fill 10% of their format's value space, so 10% of first attempts collide with an input.
    addresses = [".".join(f"{n:04}") for n in Random(0).sample(range(10_000), 1000)]
    first_attempts = {surrogate(Entity("ipv4", address), KEY) for address in addresses}
    assert len(first_attempts & set(addresses)) > 70

    *replacements, combined_text = collect_redacted_texts(
        spark, [*addresses, " ".join(addresses)]
    )

    assert replacements == combined_text.split()
    assert (
        len(set(replacements)) == len(addresses)
        and len(set(replacements) & set(addresses)) <= 3
    )
    assert all(old != new for old, new in zip(addresses, replacements))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(1), 200_000)
    rows = [(1, None), (2, ""), (3, NON_PII_TEXT), (None, "at 192.0.2.17")]
    rows += [(4, f"{long_text} a@b.org")] * 2

    redacted_df = replace_personal_data(
        with_conflicting_columns(table(spark, rows)), KEY
    )

    null_id_row, *clean_rows, long_row, duplicate_row = collect_rows(
        redacted_df, "doc_id", "text", "entities", "digest"
    )
    assert clean_rows == [(*row, [], "extra") for row in rows[:3]]
    assert null_id_row[2] == [("ipv4", 3, 13)] and "192.0.2.17" not in null_id_row[1]
    assert (
        long_row == duplicate_row
        and long_row[1].startswith(long_text)
        and "a@b" not in long_row[1]
    )
    assert replace_personal_data(table(spark, []), KEY).isEmpty()


@pytest.mark.parametrize("text", PERSON_NAME_CASES)
def test_detects_names_by_context_and_shape_and_preserves_script(text):
    mentions = find_mentions(text)
    assert [text[start:end] for start, end, _ in mentions] == PERSON_NAME_CASES[
        text
    ].split()
    for start, end, entity in mentions:
        replacement = apply_mention_format(
            text[start:end], entity.kind, surrogate(entity, KEY)
        )
        assert replacement != text[start:end] and set(shape(replacement)) == set(
            shape(text[start:end])
        )


@pytest.mark.parametrize(
    "context", ["token = 0{}", "sk-{}", "Bearer {}", "{}@a.org", KEY_BLOCK]
)
def test_very_long_entity_is_fully_replaced(context):
    value = "".join(Random(0).choices("abcxyzABCXYZ0123", k=50_000))
    text = context.format(value)
    [(start, end, entity)] = find_mentions(text)
    replacement = apply_mention_format(
        text[start:end], entity.kind, surrogate(entity, KEY)
    )
    assert value in text[start:end]
    assert not any(value[n : n + 20] in replacement for n in range(0, len(value), 20))


def test_infers_gender_from_titles_and_propagates_names_across_documents_and_emails(
    spark,
):
    texts = [
        "Mrs. Rachel Brown and Mr. Kevin Brown",
        "Rachel wrote to kevin.brown@example.org.",
        "Maria Quillon <maria.quillon7@example.org>",
        "Quillon agreed.",
        "Brown bears are brown.",
    ]

    titled_text, email_text, sender_text, surname_text, non_pii_text = (
        collect_redacted_texts(spark, texts)
    )

    _, female_name, shared_surname, _, _, male_name, _ = titled_text.lower().split()
    assert (
        female_name in FALLBACK_NAMES["latin", "female"]
        and male_name in FALLBACK_NAMES["latin", "male"]
    )
    assert (
        email_text.startswith(
            f"{female_name.title()} wrote to {male_name}.{shared_surname}@"
        )
        and "example" not in email_text
    )
    given_name, surname, address = sender_text.split()
    assert address.startswith(f"<{given_name}.{surname}".lower())
    assert surname_text == f"{surname} agreed." != texts[3] and non_pii_text == texts[4]


def test_injected_names_are_replaced_one_to_one_and_other_text_is_unchanged(spark):
    rng = Random(3)
    names = [word.title() for word in dict.fromkeys(generate_words(rng, 700, "south"))]
    templates = [
        "Mrs. {} {}",
        "{} {}",
        "{} van {}",
        "{} K. {}",
        "{1}",
        "{0}",
        "{1}, {0}",
    ]
    texts = [
        f"{generate_text(rng, 9).capitalize()} {template.format(*person)} {generate_text(rng, 9)}."
        for person in zip(names[::2], names[1::2])
        for template in (rng.choice(templates[:4]), rng.choice(templates))
    ]

    redacted_texts = collect_redacted_texts(spark, texts)

    before, after = (
        re.split("[ .,]", " ".join(corpus)) for corpus in (texts, redacted_texts)
    )
    changes = {(old, new) for old, new in zip(before, after, strict=True) if old != new}
    injected_names = set(names) & set(before)
    assert {old for old, _ in changes} == injected_names and not injected_names & set(
        after
    )
    assert len(changes) == len({new for _, new in changes}) == len(injected_names)
    female_names = {
        text.split("Mrs. ")[1].split()[0].lower()
        for text in redacted_texts
        if "Mrs. " in text
    }
    assert len(female_names) > 50
    assert {name.split("-")[0] for name in female_names} <= set(
        FALLBACK_NAMES["latin", "female"]
    )


def test_redaction_matches_reference_using_global_mapping(spark):
    rng = Random(4)
    addresses = [".".join(f"{n:04}") for n in rng.sample(range(10_000), 300)]
    texts = [" to ".join(rng.choices(addresses, k=4)) for _ in range(400)]
    reserved = {address for text in texts for address in text.split(" to ")}
    candidates_by_attempt = [
        {a: surrogate(Entity("ipv4", a), KEY, attempt) for a in reserved}
        for attempt in range(4)
    ]
    mapping = {}
    for candidates in candidates_by_attempt:
        mapping = {
            a: new for a, new in candidates.items() if new not in reserved
        } | mapping
        reserved |= set(candidates.values())

    expected = [" to ".join(map(mapping.get, text.split(" to "))) for text in texts]
    assert (
        collect_redacted_texts(spark, texts) == expected
        and mapping != candidates_by_attempt[0]
    )
