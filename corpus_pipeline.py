"""Pipeline from raw documents to shuffled token IDs: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import MIXTURE, encode_with_digests
from tallyhouse.plans.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component at an 80% similarity threshold."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, in random order. Documents with a null source count as one source."""
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, the token count, and digests that verify the tokens decode to the text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
