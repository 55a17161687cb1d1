"""Synthetic training data for the PII model.

Sentence templates are filled with fake personal details and interleaved with corpus passages. Many
names are sampled from the corpus or built from random syllables, so the model has to learn from
context instead of memorising a list of names.
"""

import random
import re
from collections.abc import Iterator, Sequence
from string import Formatter, ascii_lowercase

from tillbook.llm.spans import Span

# Placeholders are named after their kind. ``part`` is the given or family name of ``person``,
# which may be a full name.
_NAME_INTRO_TEMPLATES = """\
My name is {person}|my name is {person}|Mr. {person}|Mrs. {person}|Ms. {person}|Mr {person}
Dr. {person}|Dr {person}|Prof. {person}|Dear {person},|Kind regards, {person}|Sincerely, {person}
signed by {person}|Name: {person}|Please contact {person}|a patient named {person}|Herr {person}
Frau {person}|Mein Name ist {person}|Monsieur {person}|Madame {person}|Je m'appelle {person}
Me llamo {person}|el señor {person}|la señora {person}"""
_PII_DETAIL_TEMPLATES = """\
She lives at {address}.|He lives at {address} with|Address: {address}|Ship it to {address}, please.
moved to {address} last year|{address}|Call me on {local_phone}.|Phone: {local_phone}
Tel. {local_phone}|call {local_phone} today|mobile {local_phone}|born on {birth_date} in
Date of birth: {birth_date}|DOB {birth_date}|was born {birth_date}.|geboren am {birth_date}
SSN {identifier}|social security number is {identifier}.|Passport no. {identifier}
account number {identifier}|IBAN: {identifier}"""
_NAME_MENTION_TEMPLATES = """\
{part} agreed.|Later {part} left.|and {part} said|{part} was late.|with {part} and|{part}
Then {part} went home.|We thanked {part}.|{word} {word} {part} {word} {word}|{part} {word} {word}
{word} {part} {word}|{word} {word} {part}"""
_NON_PII_TEMPLATES = """\
The meeting is on {date}.|Released {date} as version {version}.
See page {number}, section {version}.|Order {number} has shipped.
Version {version}.|It costs {number} dollars.|In {year} there were {number} of them.|Updated: {date}
Licensed under the Apache License, Version 2.0.|The GNU General Public License, version 3.
Released under the MIT License.|Licensed under CC BY-NC 4.0.|All rights reserved.|Dear customer,
We flew from New York to Paris on Monday.|The United Nations met in March.
The name is not known.|Please contact the office for details.|It was a long road and a quiet street.
{short}. {other}|{short} {other}|{word} {other} {other} {word}|{other} {other}
{word}. {short}. {other}"""

_SEPARATORS_AFTER_PUNCTUATION = (" ", " ", "\n")
_SEPARATORS_AFTER_WORD = (
    ". ",
    ".\n",
    ", ",
    " said. ",
    " is here. ",
    " will come, ",
    " and ",
)

_GIVEN_NAMES = "Anna David Elena Fatima Hans James John Laura Maria Mary Michael Pierre Robert Sarah Wei"
_FAMILY_NAMES = "Brown Chen Dubois Garcia Johnson Jones Khan Lopez Martin Miller Müller Nguyen Smith"
_COMMON_WORDS = "a in is it of the to was"
_MONTHS = "January February March April May June July August September October November December"
_STREET_SUFFIXES = "Street Road Avenue Lane Drive Boulevard Way Court St Rd Ave"
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0#### ######",
    "0# ## ## ## ##",
)
_IDENTIFIER_FORMATS = (
    "###-##-####",
    "#########",
    "X########",
    "DE####################",
    "#" * 16,
)


def generate_labelled_texts(
    corpus_passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts and their PII spans. ``corpus_passages`` is assumed to have no PII."""
    rng = random.Random(seed)
    # Non-person entities reuse the mention templates, so only an introduction identifies a person.
    template_sets = (
        _NAME_INTRO_TEMPLATES,
        _PII_DETAIL_TEMPLATES,
        _NAME_MENTION_TEMPLATES,
        _NAME_MENTION_TEMPLATES.replace("{part}", "{thing}"),
        _NON_PII_TEMPLATES,
    )
    groups = [re.split(r"[|\n]", template_set) for template_set in template_sets]
    reserved_words = _find_two_letter_words(
        [*template_sets, _COMMON_WORDS, _STREET_SUFFIXES]
    )
    for _ in range(count):
        passages = rng.choices(corpus_passages, k=3) if corpus_passages else []
        words = re.findall(r"[^\W\d_]{6,}", rng.choice(corpus_passages or [""]))
        words = [
            word for word in words if word.lower() not in " ".join(passages).lower()
        ]
        person = _SyntheticPerson(
            rng, words, reserved_words | _find_two_letter_words(passages)
        )
        sample_sizes = (1, 2, rng.randint(0, 3), rng.randint(0, 3), 4)
        templates = [
            template
            for group, k in zip(groups, sample_sizes)
            for template in rng.choices(group, k=k)
        ]
        introduction, *segments = [
            *map(person.fill, templates),
            *([(passage, None)] for passage in passages),
        ]
        rng.shuffle(segments)
        segments.insert(
            rng.choice([0, 1, 1, rng.randint(0, len(segments))]), introduction
        )
        text, spans = "", []
        for segment in segments:
            for fragment, kind in segment:
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(fragment)))
                text += fragment
            text += rng.choice(
                _SEPARATORS_AFTER_PUNCTUATION
                if text.endswith((".", ","))
                else _SEPARATORS_AFTER_WORD
            )
        yield text, spans


def _find_two_letter_words(texts: Sequence[str]) -> set[str]:
    return set(re.findall(r"\b\w\w\b", " ".join(texts).lower()))


class _SyntheticPerson:
    """Generates the fake values for one training text, which describes a single person."""

    def __init__(self, rng: random.Random, words: list[str], ordinary: set[str]):
        self._chance = rng
        self._words = words
        self._ordinary = ordinary
        given = self._short_or_long_name(_GIVEN_NAMES)
        family = self._short_or_long_name(_FAMILY_NAMES)
        name_part = rng.choice([given, family])
        self._names = {
            "person": rng.choice([name_part, f"{given} {family}"]),
            "part": name_part,
            "thing": self._short_or_long_name(
                "Nobody Everyone London Parliament Monday"
            ),
        }

    def fill(self, template: str) -> list[tuple[str, str | None]]:
        """Render the template as ``(fragment, kind)`` pairs, where ``kind`` is None for non-PII."""
        fragments = []
        for literal, field, _, _ in Formatter().parse(template):
            fragments += (
                [(literal, None), self._value(field)] if field else [(literal, None)]
            )
        return fragments

    def _value(self, field: str) -> tuple[str, str | None]:
        choice = self._chance.choice
        match field:
            case "person" | "part" | "thing":
                name = self._names[field]
                case_draw = self._chance.random()
                if case_draw < 0.1:
                    name = name.upper()
                elif case_draw > 0.7 and field != "person":
                    name = name.lower()
                return name, None if field == "thing" else "name"
            case "address":
                street = f"{self._name('Main High Oak Church Park')} {choice(_STREET_SUFFIXES.split())}"
                return (
                    f"{self._digits(choice(['#', '##', '###', '####']))} {street}",
                    field,
                )
            case "local_phone":
                return self._digits(choice(_PHONE_FORMATS)), field
            case "identifier":
                return self._digits(choice(_IDENTIFIER_FORMATS)), field
            case "birth_date":
                return self._date(), field
            case "short":
                return (
                    choice("AEIOU") + choice("hmnrst") + choice(["", "", "d", "s"]),
                    None,
                )
            case "other":
                return self._name("Black Friday North Sea"), None
            case "word":
                return self._name(_COMMON_WORDS).lower(), None
            case "date":
                return self._date(), None
        formats = {
            "version": ["#.#", "#.##.#"],
            "year": ["19##"],
            "number": ["#", "###", "#####"],
        }
        return self._digits(choice(formats[field])), None

    def _short_or_long_name(self, common_names: str) -> str:
        # Avoid names that also occur as regular words in the text, which would give mentions of
        # the same token conflicting labels.
        short_name = "".join(self._chance.choices(ascii_lowercase, k=2))
        if self._chance.random() < 0.2 and short_name not in self._ordinary:
            return short_name.capitalize()
        return self._name(common_names)

    def _name(self, common_names: str) -> str:
        choice = self._chance.choice
        syllables = "".join(
            choice("bdfgklmnprstvz") + choice("aeiou")
            for _ in range(choice([2, 3, 4, 5]))
        )
        candidates = [
            choice(common_names.split()),
            syllables,
            choice(self._words or [syllables]),
        ]
        return choice(candidates).capitalize()

    def _date(self) -> str:
        day, month, year = (
            self._chance.randint(*bounds) for bounds in ((1, 28), (1, 12), (1930, 2025))
        )
        month_name = _MONTHS.split()[month - 1]
        formatted = [
            f"{day} {month_name} {year}",
            f"{month_name} {day}, {year}",
            f"{year}-{month:02}-{day:02}",
        ]
        return self._chance.choice(
            [*formatted, f"{day:02}/{month:02}/{year}", f"{day}.{month}.{year}"]
        )

    def _digits(self, fmt: str) -> str:
        return re.sub("#", lambda _: str(self._chance.randrange(10)), fmt)
