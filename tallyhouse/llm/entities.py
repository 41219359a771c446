"""What personal data looks like in a text, and when two mentions mean the same. Built-in expressions only."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Common given names, in one list per script and gender: Latin, Cyrillic and Greek, each female and then male.
GIVEN_NAMES = (
    "Alice Barbara Carmen Charlotte Claudia Elizabeth Emily Emma Isabel Jane Jennifer Jessica Julia Laura Linda Lucía "
    "Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula Valérie".split(),
    "Andreas Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus "
    "Manuel Matthew Michael Miguel Pablo Paul Peter Philippe Pierre Richard Robert Thomas William".split(),
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
)

# Forms of address after which capitalised words are a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra".split()

_CALLING_CODE = r"^\+\d{1,3}(?=\D)|^\+\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_IPV6 = rf"(?<!:)[23fF]\p{{XDigit}}{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)

# Numbers are known by their shape. One with a mistyped digit is hardly less private, so no check digit is demanded.
_NUMBERS = {
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?![A-Za-z])",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)|{_IPV6}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?\d{3,4}[ .-]|\d{3}-\d{3,4}-|\d{3}\.\d{3}\.)\d{4}"
    r"|\+\d(?:[ -]?\d){7,14}(?!\.\d)",
}

ENTITY_KINDS = ("email", *_NUMBERS, "name")

_WORD_START = r"(?<![\p{L}\p{N}])"
_NAME = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}+(?![\p{L}\p{N}])"
)
_NUMBER = rf"(?=[\d+(A-Zf])(?<![A-Za-z\d])(?:{'|'.join(_NUMBERS.values())})(?!\d)"


def has_mention(text: Column, given_names: Sequence[Sequence[str]]) -> Column:
    """Whether the text mentions any personal data."""
    return text.rlike(
        rf"{_WORD_START}(?:{_EMAIL}|{_person_pattern(given_names)})|{_NUMBER}"
    )


def mention_pattern(text: Column, given_names: Sequence[Sequence[str]]) -> Column:
    """The pattern of all mentions in this text.

    A person is known by a title or a given name in front. Each word of such a name is then a mention wherever the same
    text has it, also on its own.
    """
    people = regexp_extract_all(
        text, lit(_WORD_START + _person_pattern(given_names)), 1
    )
    words = array_join(
        array_distinct(flatten(transform(people, lambda name: split(name, "[ -]")))),
        "|",
    )
    names = concat(
        lit(f"{_WORD_START}(?:"), nullif(words, lit("")), lit(r")(?![\p{L}\p{N}])")
    )
    return concat_ws("|", lit(f"{_WORD_START}{_EMAIL}|{_NUMBER}"), names)


def classify_mention(mention: Column) -> Column:
    """Which of the ``KINDS`` a mention is."""
    tests = [
        (mention.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in _NUMBERS.items()
    ]
    return reduce(
        lambda case, test: case.when(*test), tests, when(mention.contains("@"), "email")
    ).otherwise("name")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """What all spellings of a mention share: no letter case, and for a number neither separators nor calling code."""
    bare_number = regexp_replace(mention, rf"{_CALLING_CODE}|\W", "")
    return lower(when(kind.isin("email", "ip", "name"), mention).otherwise(bare_number))


def _person_pattern(given_names: Sequence[Sequence[str]]) -> str:
    """A pattern whose one group is a person's name without the titles."""
    given = (
        "|".join(re.escape(name) for names in given_names for name in names) or "(?!)"
    )
    titles = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
    return (
        rf"(?=\p{{Lu}})(?:{titles}|(?=(?:{given}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}})"
    )
