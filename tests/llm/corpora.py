"""Small test corpora covering edge cases. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block row_no run rest digest count key rate node cell shard place kept ids offset pattern kind text_sha256"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random words that compress like prose, with a different sequence for each seed."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "o", "lis", "mu", "ké", "dor", "an", "vi", "sch"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [f"w{rng.randrange(3)}"], [words[i], "and"]])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "one"),
    (904, "ONE"),
    (905, "no break wide\x1c \x85 space\x00 😀 한국어 <|endoftext|>"),
    (None, generate_prose(1, 50)),
    (None, None),
    (906, generate_prose(2, 50)),
    (906, generate_prose(2, 50)),
    (907, generate_prose(3, 50)),
    (907, generate_prose(4, 50)),
    (-(2**62), generate_prose(5, 50)),
    (2**62 + 1, "\n" + generate_prose(5, 50).replace(" ", " \r\n", 7)),
    (908, generate_prose(6, 60_000)),
    (909, "x" * 30_000),
]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and string ``extra_columns``, plus columns operators must tolerate."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *[(name, pa.string()) for name in ("text", *extra_columns)],
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    passthrough = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "odd `name`.here")
    ]
    return spark.createDataFrame(table).select(
        "*", *passthrough, create_map(lit(1), lit(2)).alias("tags")
    )


def read_sample_rows(sample_dir: str, *extra_columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def id_rank(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id
