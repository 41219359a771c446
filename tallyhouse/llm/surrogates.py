"""Keyed stand-ins for personal data that look like what they replace. Built-in expressions only."""

import hashlib
import hmac
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    element_at,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

# So many proposals have exactly the shape of their entity. Later ones grow, so that even a crowded shape ends.
FORMAT_PRESERVING_ATTEMPTS = 8

# Classes of characters, and what a member of each is replaced with. The first class that fits counts.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouàáâäèéêëìíîïòóôöùúûü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτ"),
    (r"\p{IsHangul}", "경미민서선성수연영우원윤은재정준지진하현"),
    (r"\p{IsHan}", "东丽伟华国安平建志敏文明春林海玉秀英金雪"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)

# The endings of family names that show a gender, and so stay.
_GENDERED_ENDING = (
    r"(?<=..)(?:[oe]v[aá]?|sk[ai]|sson|dóttir|[ое]ва?|ина?|ск(?:ий|ая)|ος|ου|ης)$"
)

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def swap_given_name(
    entity: Column, given_names: Sequence[Sequence[str]], secret: bytes
) -> Column:
    """Another name from the same list, or null for a name that is in none.

    Each list is put in a keyed order, and every name moves on to the next, so no two get the same.
    """
    swaps = {}
    for names in given_names:
        fresh = {name.lower() for name in names} - swaps.keys()
        ring = sorted(
            fresh, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        if len(ring) > 1:
            swaps.update(zip(ring, ring[1:] + ring[:1], strict=True))
    return str_to_map(
        lit(",".join(f"{name}:{other}" for name, other in swaps.items()))
    )[entity]


def derive_seed(kind: Column, entity: Column, attempt: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 from which a proposal is drawn. Without the secret it tells nothing about the entity."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    digest = concat_ws(":", kind, attempt, entity).cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key)), digest), 256)
        )
    return digest


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, attempt: Column
) -> Column:
    """A stand-in for an entity: digits for digits, and vowels and consonants for their like in the same script.

    An address keeps its top-level domain, and a name an ending that shows its gender. A card keeps the digit of its
    network and an IBAN its country, and both get valid check digits. The numbers of an IP address keep their lengths.
    """
    ending = (
        when(kind == "email", regexp_extract(entity, r"\.[^.]+$", 0))
        .when(kind == "name", regexp_extract(entity, _GENDERED_ENDING, 0))
        .otherwise("")
    )
    growth = repeat(
        left(entity, lit(1)), greatest(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
    )
    drawn = _randomize_text(
        concat(growth, left(entity, length(entity) - length(ending))), seed
    )
    return (
        when(
            kind == "card",
            _append_luhn_digit(concat(left(entity, lit(1)), substr(drawn, lit(3)))),
        )
        .when(kind == "iban", _build_iban(left(entity, lit(2)), substr(drawn, lit(5))))
        .when(
            (kind == "ip") & (attempt >= FORMAT_PRESERVING_ATTEMPTS),
            _documentation_address(seed),
        )
        .when((kind == "ip") & entity.contains(":"), _randomize_hextets(entity, seed))
        .when(kind == "ip", _randomize_octets(entity, seed))
        .otherwise(concat(drawn, ending))
    )


def apply_mention_format(
    mention: Column, kind: Column, entity: Column, surrogate: Column
) -> Column:
    """Write a surrogate with the separators, letter case and calling code of one mention."""
    symbols = regexp_replace(surrogate, _NON_ALPHANUMERIC, "")
    n_replaced = regexp_count(entity, lit(_ALPHANUMERIC))

    def replace(character: Column, at: Column) -> Column:
        from_end = regexp_count(substr(mention, at + 1), lit(_ALPHANUMERIC))
        # The first symbol also takes those by which the surrogate is longer.
        new = when(
            from_end == n_replaced, left(symbols, length(symbols) - from_end + 1)
        )
        new = new.otherwise(substr(symbols, -from_end, lit(1)))
        stays = ~character.rlike(_ALPHANUMERIC) | (from_end > n_replaced)
        return (
            when(stays, character)
            .when(character != lower(character), initcap(new))
            .otherwise(new)
        )

    return (
        when(kind == "ip", surrogate)
        .when(
            (kind == "name") & (length(surrogate) != length(entity)), initcap(surrogate)
        )
        .otherwise(array_join(transform(split(mention, ""), replace), ""))
    )


def _random_index(seed: Column, at: Column, choices: Column) -> Column:
    return pmod(xxhash64(seed, at), choices).cast("int")


def _randomize_text(text: Column, seed: Column) -> Column:
    def replace(character: Column, at: Column) -> Column:
        cases = [
            (character.rlike(members), alphabet) for members, alphabet in _ALPHABETS
        ]
        alphabet = reduce(
            lambda known, case: known.when(*case), cases[1:], when(*cases[0])
        ).otherwise(character)
        return substr(alphabet, _random_index(seed, at, length(alphabet)) + 1, lit(1))

    return array_join(transform(split(text, ""), replace), "")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the digit of Luhn's formula."""

    def weigh(digit: Column, at: Column) -> Column:
        weighted = digit.cast("int") * (2 - at % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    total = aggregate(
        transform(split(reverse(digits), ""), weigh),
        lit(0),
        lambda sum_, term: sum_ + term,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Put between them the two digits that make the whole leave 1 modulo 97, with letters counting from 10."""

    def carry(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    remainder = aggregate(split(concat(account, country, lit("00")), ""), lit(0), carry)
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _randomize_hextets(address: Column, seed: Column) -> Column:
    """The first group stays, since it only tells the kind of network."""

    def replace(character: Column, at: Column) -> Column:
        return when((at < 4) | (character == ":"), character).otherwise(
            lower(F.hex(_random_index(seed, at, lit(16))))
        )

    return array_join(transform(split(address, ""), replace), "")


def _randomize_octets(address: Column, seed: Column) -> Column:
    def replace(octet: Column, at: Column) -> Column:
        lowest, choices = (
            element_at(lit(values), length(octet))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return (lowest + _random_index(seed, at, choices)).cast("string")

    return array_join(transform(split(address, r"\."), replace), ".")


def _documentation_address(seed: Column) -> Column:
    """An address in the IPv6 range that is reserved for examples, which is too large to run out."""
    return concat(
        lit("2001:db8"),
        regexp_replace(lower(F.hex(substring(seed, 1, 12))), "....", ":$0"),
    )
