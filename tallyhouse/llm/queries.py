"""Queries that run each operator on a directory's full ``documents`` table with production settings.

Where an operator's output is as large as the corpus, the query returns digests instead, so that runs can be compared.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.llm.batches import Batches, map_batches, split_by_offsets
from tallyhouse.llm.bpe import ID_TYPE, Vocabulary, round_trip
from tallyhouse.llm.corpus import read_documents, collapse_whitespace
from tallyhouse.llm.entities import ENTITY_KINDS
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard_join import find_near_duplicates
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.mixing import Mixture, mix_sources
from tallyhouse.llm.pieces import resolve_tokenizer_file
from tallyhouse.llm.pii import replace_personal_data
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.secret_scan import BASE_RULES, find_secrets
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.plans.scratch import new_scratch_path

MIXTURE = Mixture(
    {"src0": 2.0, "src1": 3.0, "src2": 2.0, "src3": 0.5}, other_weight=1.0
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

SECRET_CONF = "spark.tallyhouse.surrogates.secret"
# This default is public, so use it only for trying out the query.
DEMO_SECRET = "tallyhouse trial"


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical copy, duplicate group size and SHA-256 of the whitespace-normalized text."""
    duplicates = find_exact_duplicates(read_documents(spark, sf_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates keyed by the session's ``SECRET_CONF``, and count the replacements."""
    secret = spark.conf.get(SECRET_CONF, DEMO_SECRET).encode()
    pseudonymized = replace_personal_data(
        read_documents(spark, sf_dir).select("doc_id", "text"), secret
    )
    return pseudonymized.withColumn(
        "n_entities", sum(col(f"n_{kind}") for kind in ENTITY_KINDS)
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split and all rows with a null id are ``held_out`` from training."""
    docs = read_documents(spark, sf_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_with_digests(read_documents(spark, sf_dir)).drop("ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and return the ``bpe_round_trip`` columns plus the token ``ids``."""
    return round_trip(docs, Vocabulary.read(resolve_tokenizer_file(RANKS_FILE))).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents so that each source's share of the text follows ``MIXTURE``."""
    return mix_sources(read_documents(spark, sf_dir), MIXTURE, annotate=True)


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, sf_dir))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files to the scratch directory, then read them back for each document's offset, length and CRC-32."""

    def add_checksums(batches: Batches) -> Batches:
        for batch in batches:
            id_lists = split_by_offsets(
                batch["ids"].values.to_numpy().astype(ID_TYPE),
                batch["ids"].offsets.to_numpy(),
            )
            checksums = np.array([zlib.crc32(ids) for ids in id_lists], np.int64)
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums)
            )

    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, sf_dir),
        path,
        resolve_tokenizer_file(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_files(spark, path), add_checksums, schema)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match counts and span digest for the base rules, plus the spans matched by all rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows, and the SHA-256 of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, sf_dir))
    normalized_text = trim(collapse_whitespace(col("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    return assess_quality(read_documents(spark, sf_dir))


QUERIES = (
    exact_dedup,
    pii_surrogates,
    language_id,
    bpe_round_trip,
    source_mix,
    jaccard_components,
    token_files,
    secret_scan,
    substring_dedup,
    quality_rules,
)
