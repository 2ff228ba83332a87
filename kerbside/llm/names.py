"""Rule-based detection of person names using context and word shape."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple

import regex

from kerbside.llm import name_lists as lists
from kerbside.llm.name_lists import FEMALE, MALE, NAME_POOLS, UNKNOWN

# Longer runs of capitalised words are treated as headings, unless a title or known given name occurs.
_MAX_UNMARKED_NAME_WORDS = 5

_TITLE_GENDERS = {
    title: gender for gender, titles in lists.TITLES.items() for title in titles
}
_HONORIFIC_GENDERS = {
    word: gender for gender, words in lists.HONORIFICS.items() for word in words
}
_PATRONYMIC_GENDERS = {"بن": MALE, "بنت": FEMALE}

# Match a capitalised word, or any Arabic word, since that script has no case.
_CAPITALS = "".join(filter(str.isupper, map(chr, range(0x2000))))
_WORD_PATTERN = re.compile(
    rf"[{_CAPITALS}\u0621-\u064a](?<!\w.)"
    r"(?:[^\W\d_]++|[\u0300-\u036f\u064b-\u065f]|[-'’](?=[^\W\d_]{2}))++(?!\w)"
)
_NAME_SEPARATOR_PATTERN = re.compile(
    rf" (?:[{_CAPITALS}]\. )*(?:(?:{'|'.join(lists.PARTICLES)}) )*"
)
_ABBREVIATION_PATTERN = regex.compile(r"\b[B-DF-HJ-NP-TV-Z]{2,}\b")

_CJK_CHAR_PATTERN = re.compile(r"[\u3040-\ud7a3]")
_FAMILY = "|".join(lists.CJK_FAMILY_NAMES)
_HONORIFIC = "|".join(_HONORIFIC_GENDERS)
_CJK_NAME_PATTERN = regex.compile(
    rf"(?P<part>{_FAMILY})(?P<given>\p{{Han}}{{1,2}}?)??(?P<honorific>{_HONORIFIC})"
    rf"|(?<=^|\P{{Han}}|[叫是和与])(?P<part>{_FAMILY}) ?(?P<given>\p{{Han}}{{1,2}}?)"
    r"(?=$|\P{Han}|[是和与在说的])"
    r"|(?P<part>\p{Han}{1,4}|\p{Katakana}[\p{Katakana}ー]{1,15})(?P<honorific>さん|くん)"
    r"|\b(?P<part>\p{Hangul}{2,4}?) ?(?P<honorific>씨)"
    r"|(?<![\p{Katakana}ー])(?P<part>[\p{Katakana}ー]++)(?:・(?P<part>[\p{Katakana}ー]++))+"
)


class NameToken(NamedTuple):
    """A candidate name token with its character offsets and lowercase value."""

    start: int
    end: int
    value: str


class NameDetector:
    """Detect person names in a text.

    ``words`` holds the candidate tokens, and ``genders`` maps each confirmed one to its gender.

    A run of capitalised words of any length is a name if it follows a title or an introduction, or
    starts with a known given name. Otherwise it needs at least two distinct words, none of which is
    a stop word, an abbreviation, an institution word or also present in lowercase. A title sets the
    gender of the given name. Arabic and CJK names need a title, a known name part or a patronymic.
    """

    def __init__(self, text: str):
        self._text = text
        self.words = [
            NameToken(*match.span(), fold_case(match[0]))
            for match in _WORD_PATTERN.finditer(text)
        ]
        self.genders: dict[str, str] = {}
        self._add_lone()
        for run in self._runs():
            self._judge(run)
        if not text.isascii() and _CJK_CHAR_PATTERN.search(text):
            self._add_eastern()

    def is_ordinary(self, value: str) -> bool:
        """Return whether a token is a stop word or also appears in lowercase in the text."""
        appears_in_text = not self._tokens.isdisjoint((value, value + ",", value + "."))
        return (appears_in_text and value.islower()) or value in lists.STOP_WORDS

    @cached_property
    def _tokens(self) -> set[str]:
        return set(self._text.split())

    def _add_lone(self) -> None:
        """Record names in "Family, Given" form and single words after an introduction phrase."""
        for family, given in pairwise(self.words):
            if (
                given.value in NAME_POOLS
                and self._text[family.end : given.start] == ", "
            ):
                self._note([family, given] if self._looks_like_name([family]) else [])
        if any(phrase[1:] in self._text for phrase in lists.INTRODUCTION_PHRASES):
            folded_text = fold_case(self._text)
            for word in self.words:
                if word.start and folded_text.endswith(
                    lists.INTRODUCTION_PHRASES, 0, word.start - 1
                ):
                    self._note([word])

    def _runs(self) -> Iterator[list[NameToken]]:
        """Yield runs of two or more adjacent candidate tokens. The last run may be empty."""
        run = []
        for word, next_word in pairwise(self.words):
            is_abbreviated = (
                word.value in _TITLE_GENDERS and self._text[word.end] == "."
            )
            if _NAME_SEPARATOR_PATTERN.fullmatch(
                self._text, word.end + is_abbreviated, next_word.start
            ):
                run += [next_word] if run else [word, next_word]
            elif run:
                yield run
                run = []
        yield run

    def _judge(self, run: list[NameToken]) -> None:
        if run and not self._text[run[0].start].isupper():
            self._judge_uncased(run)
            return
        title_gender = None
        for is_name_part, words in groupby(run, self._can_be_part):
            words = list(words)
            if not is_name_part:
                title_gender = _TITLE_GENDERS.get(words[-1].value)
            elif title_gender is not None:
                self._note(
                    list(takewhile(_is_not_institution_word, words)), title_gender
                )
            else:
                # The first word may be capitalised only because it starts a sentence.
                candidate = words[1:] if self.is_ordinary(words[0].value) else words
                self._note(candidate if self._has_the_shape(candidate) else [])
                self._note(_trim_to_given_name(words))

    def _judge_uncased(self, run: list[NameToken]) -> None:
        for i, word in enumerate(run):
            if word.value in _TITLE_GENDERS:
                self._note(run[i + 1 : i + 3], _TITLE_GENDERS[word.value])
            elif word.value in _PATRONYMIC_GENDERS and i:
                self._note(run[i - 1 : i + 2], _PATRONYMIC_GENDERS[word.value])
            elif word.value in NAME_POOLS:
                self._note(run[i : i + 2])

    def _can_be_part(self, word: NameToken) -> bool:
        return word.value not in _TITLE_GENDERS and word.value not in lists.STOP_WORDS

    def _looks_like_name(self, words: list[NameToken]) -> bool:
        return all(
            _is_not_institution_word(word) and not self.is_ordinary(word.value)
            for word in words
        )

    def _has_the_shape(self, words: list[NameToken]) -> bool:
        if (
            not 2
            <= len({word.value for word in words})
            == len(words)
            <= _MAX_UNMARKED_NAME_WORDS
        ):
            return False
        span_text = self._text[words[0].start : words[-1].end]
        if _ABBREVIATION_PATTERN.search(span_text):
            return False
        if (
            span_text.isupper()
            and 2 * len(self.words) > len(self._tokens) + _MAX_UNMARKED_NAME_WORDS
        ):
            return False
        return self._looks_like_name(words)

    def _note(self, words: list[NameToken], gender: str = UNKNOWN) -> None:
        parts = [
            word.value
            for word in words
            if word.value not in _TITLE_GENDERS | _PATRONYMIC_GENDERS
        ]
        for part in parts:
            self.genders.setdefault(part, UNKNOWN)
        if gender and len(parts) > 1:
            self.genders[parts[0]] = gender

    def _add_eastern(self) -> None:
        for match in _CJK_NAME_PATTERN.finditer(self._text):
            spans = *match.spans("given"), *match.spans("part")
            name_words = [
                NameToken(start, end, self._text[start:end]) for start, end in spans
            ]
            self.words += name_words
            self._note(name_words, _HONORIFIC_GENDERS.get(match["honorific"], UNKNOWN))


def fold_case(text: str) -> str:
    """Lowercase the text while preserving its length."""
    return text.replace("İ", "I").lower()


def _is_not_institution_word(word: NameToken) -> bool:
    return word.value not in lists.INSTITUTION_WORDS


def _trim_to_given_name(words: list[NameToken]) -> list[NameToken]:
    for i, (word, next_word) in enumerate(zip(words, words[1:])):
        if word.value in NAME_POOLS and next_word.value != word.value:
            return [
                word,
                next_word,
                *takewhile(_is_not_institution_word, words[i + 2 :]),
            ]
    return []
