"""All names, addresses and numbers in this file are synthetic test data."""

import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.entities import GIVEN_NAMES, ENTITY_KINDS
from tallyhouse.llm.pii import assign_surrogates, replace_personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, read_sample_rows
from tests.support.compare import assert_same_rows, collect_tuples

SECRET = b"made up for the tests"
PII_TEXTS = {
    1: "Write to jo.doe7@mail.example.com, or JO.DOE7@MAIL.EXAMPLE.COM; not to ann@mail.example.com.",
    2: "+1 (202) 555-0143 10.20.133.4 or 202-555-0143 or +49 30 5550143",
    3: "Pay 4000 1234 5678 9017 = 4000123456789017!! Number 900-12-3456.",
    4: "Mary Quillfeather met Dr. John Oakhollow. Later Quillfeather left, and Mary slept.",
    5: "Ирина Выдумкина и Иван Выдумкин",
    6: "jo.doe7@mail.example.com\nMs Quillfeather",
    7: " ".join(f"10.1.{number // 100}.{number % 100}" for number in range(3_000)),
}
NON_PII_ROWS = [
    *EDGE_CASE_ROWS,
    (
        800,
        "Version 1.2.3.4.5 of 2024-01-15 costs 1,234.50 at 999.1.1.1; see @home. Mr. nobody",
    ),
]


def get_char_classes(text):
    """Map characters to their classes. Given names are masked, as their surrogates may differ in length."""
    text = re.sub(
        rf"\b({'|'.join(name for names in GIVEN_NAMES for name in names)})\b", "_", text
    )
    return re.sub("[a-zа-я]", "a", re.sub("[A-ZА-Я]", "A", re.sub(r"\d", "0", text)))


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [*PII_TEXTS.items(), (None, PII_TEXTS[3]), (3, PII_TEXTS[3]), *NON_PII_ROWS]
    return (
        replace_personal_data(create_corpus_df(spark, rows), SECRET)
        .toArrow()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def texts(replaced):
    return {
        row["doc_id"]: row["text"] for row in replaced if row["doc_id"] in PII_TEXTS
    }


def test_counts_mentions_and_leaves_non_pii_rows_unchanged(replaced):
    counts = [
        (
            row["doc_id"],
            {kind: row[f"n_{kind}"] for kind in ENTITY_KINDS if row[f"n_{kind}"]},
        )
        for row in replaced
    ]
    assert dict(pair for pair in counts if pair[1]) == {
        1: {"email": 3},
        2: {"phone": 3, "ip": 1},
        3: {"card": 2, "national_id": 1},
        None: {"card": 2, "national_id": 1},
        4: {"name": 6},
        5: {"name": 4},
        6: {"email": 1, "name": 1},
        7: {"ip": 3_000},
    }
    assert len(replaced) == len(PII_TEXTS) + 2 + len(NON_PII_ROWS)
    non_pii_rows = [
        (row["doc_id"], row["text"])
        for row, (_, mentions) in zip(replaced, counts, strict=True)
        if not mentions
    ]
    assert_same_rows(non_pii_rows, NON_PII_ROWS)
    assert all(row["kind"] == "kind" and row["rest"] == "rest" for row in replaced)


def test_replaces_values_and_preserves_formats(texts):
    assert [get_char_classes(texts[doc_id]) for doc_id in PII_TEXTS] == [
        get_char_classes(text) for text in PII_TEXTS.values()
    ]
    assert not re.search(
        r"(?i)doe7|555.?0143|10\.20\.133|9017|12-3456|Quill|Oakh|Выдум",
        " ".join(texts.values()),
    )
    assert re.fullmatch(r"Write to \S+\.com, or \S+\.COM; not to \S+\.com\.", texts[1])
    assert re.fullmatch(r"\+1 .* or \+49 .*", texts[2])
    assert passes_luhn(re.search(r"4\d{15}", texts[3])[0])
    assert all(0 < int(octet) < 255 for octet in re.findall(r"\d+", texts[7]))


def test_mentions_of_same_entity_share_a_surrogate(texts):
    lower, upper, other = re.findall(r"\S+@\S+\w", texts[1])
    assert lower == upper.lower() == texts[6].split()[0] != other
    assert re.match(r"\+1 \((\d+)\) (\S+) \S+ or \1-\2 ", texts[2])
    assert re.match(r"Pay (\d+) (\d+) (\d+) (\d+) = \1\2\3\4!!", texts[3])
    name_match = re.fullmatch(
        r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Later \2 left, and \1 slept\.", texts[4]
    )
    assert name_match[2] == texts[6].split()[-1] != name_match[4]


def test_name_surrogates_preserve_gender_and_script(texts):
    female_name, _, _, _, male_name, *_ = texts[4].split()
    assert female_name in set(GIVEN_NAMES[0]) - {"Mary"} and male_name in set(
        GIVEN_NAMES[1]
    ) - {"John"}
    russian_match = re.fullmatch("(.+) [А-Я][а-я]+ина и (.+) [А-Я][а-я]+ин", texts[5])
    assert russian_match[1] in set(GIVEN_NAMES[2]) - {"Ирина"} and russian_match[
        2
    ] in set(GIVEN_NAMES[3]) - {"Иван"}


def test_colliding_surrogates_are_regenerated(texts):
    assert len(set(texts[7].split()) - set(PII_TEXTS[7].split())) == 3_000


def test_iban_and_ipv6_surrogates_are_valid(spark):
    values = [
        "DE02 1234 5678 0000 0000 01",
        "DE02123456780000000001",
        "GB11TEST00000012345678",
        "2001:db8::8a2e:7334",
    ]
    result = replace_personal_data(
        create_corpus_df(spark, [(1, ", ".join(values))]), SECRET
    )
    [(text, *counts)] = collect_tuples(result, "text", "n_iban", "n_ip")
    spaced_iban, compact_iban, gb_iban, ipv6_address = text.split(", ")
    assert counts == [3, 1] and not set(values) & set(text.split(", "))
    assert spaced_iban.replace(" ", "") == compact_iban and [
        get_char_classes(spaced_iban),
        get_char_classes(gb_iban),
    ] == [get_char_classes(values[0]), get_char_classes(values[2])]
    for iban, country in ((compact_iban, "DE"), (gb_iban, "GB")):
        assert (
            iban[:2] == country
            and int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert re.fullmatch("2001:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{4}", ipv6_address)


def test_surrogates_get_longer_when_value_space_is_exhausted(spark):
    entities = spark.createDataFrame(
        [("name", vowel) for vowel in "aeiou"], "kind string, entity string"
    )
    surrogates = {
        surrogate
        for (surrogate,) in collect_tuples(
            assign_surrogates(entities, SECRET), "surrogate"
        )
    }
    assert len(surrogates) == 5 and all(len(surrogate) > 1 for surrogate in surrogates)


def test_surrogates_are_deterministic_per_secret(spark, texts):
    docs = create_corpus_df(spark, [(1, PII_TEXTS[1])])
    assert collect_tuples(replace_personal_data(docs, SECRET), "text") == [(texts[1],)]
    assert collect_tuples(replace_personal_data(docs, b"another"), "text") != [
        (texts[1],)
    ]


def test_query_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    result = dict(
        collect_tuples(queries.pii_surrogates(spark, sample_dir), "doc_id", "text")
    )
    for doc_id, text in read_sample_rows(sample_dir):
        assert not any(
            value in result[doc_id] for value in pii_pattern.findall(text or "")
        )
        assert pii_pattern.sub("", result[doc_id] or "") == pii_pattern.sub(
            "", text or ""
        )
