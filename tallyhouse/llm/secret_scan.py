"""Detect credentials using an inverted trigram index.

Each rule's regex is compiled to a Boolean trigram query. Intersections and unions of posting lists yield the candidate
documents, and the regex runs only on those. Rules with no required trigrams fall back to a full scan. Posting lists are
partitioned by document block, which keeps them short even for the most frequent trigrams.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

from tallyhouse.llm.batches import byte_view
from tallyhouse.llm.blocks import BLOCK_BYTES, Blocks, aggregate_entries
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from tallyhouse.plans.scratch import materialize

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_BYTES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """A secret type and the regex that detects it, evaluated with ASCII character classes and case folding.

    Matches are leftmost and non-overlapping. Matches whose ``group`` is shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer_token", r"(?i)\bauthorization: {0,4}bearer [\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


@dataclass(frozen=True)
class TrigramIndex:
    """Stored documents with a posting list of ``rows`` for each ``block`` and ``trigram``."""

    blocks: Blocks
    postings: DataFrame
    only: frozenset[bytes] | None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        only: frozenset[bytes] | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> "TrigramIndex":
        """Index the trigrams in ``only``, or by default all trigrams so that the index supports any rule."""
        blocks = Blocks.store(select_id_and_text(docs), block_bytes)
        postings = blocks.map(
            lambda block: _build_postings(block, only),
            "trigram int, rows array<long>, block long",
        )
        return cls(blocks, materialize(postings, "postings"), only)

    def candidates(self, queries: Sequence[Query]) -> DataFrame:
        """Return the candidate ``rows`` per query for each ``block`` that contains any queried trigram."""
        trigrams = set().union(*map(trigrams_of, queries))
        if self.only is not None and not trigrams <= self.only:
            raise ValueError("The index was built for other rules")
        postings = self.postings.where(
            col("trigram").isin([int.from_bytes(trigram) for trigram in trigrams])
        )
        by_trigram = map_from_entries(collect_list(struct("trigram", "rows"))).alias(
            "postings"
        )
        rows = array(*[expr(_matching_rows_sql(query)) for query in queries]).cast(
            "array<array<long>>"
        )
        return (
            postings.groupBy("block")
            .agg(by_trigram)
            .select("block", rows.alias("rows"))
        )

    def search(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Scan the indexed documents with ``rules``. See ``find_secrets`` for the output format."""
        queries = {
            rule: query
            for rule in rules
            if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
        }

        def verify_candidates(block: pa.Table, block_candidates: pa.Table) -> pa.Table:
            texts = dict(
                zip(block["row_no"].to_pylist(), block["text"].to_pylist(), strict=True)
            )
            rows = (
                block_candidates["rows"][0].as_py()
                if len(block_candidates)
                else [[]] * len(queries)
            )
            candidates = dict(zip(queries, rows, strict=True))
            spans = defaultdict(list)
            for rule in rules:
                for row_no in candidates.get(rule, texts):
                    spans[row_no] += [
                        (rule.kind, *span) for span in rule.spans(texts[row_no])
                    ]
            sorted_spans = [
                sorted(spans[row_no], key=lambda span: span[1]) for row_no in texts
            ]
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "spans": pa.array(sorted_spans, _SPANS_TYPE),
                }
            )

        schema = (
            "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
        )
        return self.blocks.map_with(
            self.candidates(list(queries.values())), verify_candidates, schema
        )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return one row per document with ``doc_id`` and secret ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are zero-based and in code points. Spans are sorted by start, then by rule order; spans from different rules
    may overlap. Null or empty texts have no spans. The secret values are not included in the output.
    """
    required_trigrams = frozenset().union(
        *[trigrams_of(build_trigram_query(rule.pattern)) for rule in rules]
    )
    return TrigramIndex.build(docs, required_trigrams).search(rules)


def _build_postings(block: pa.Table, only: frozenset[bytes] | None) -> pa.Table:
    data, offsets = byte_view(pc.ascii_lower(block["text"]))
    is_indexed = np.zeros(1 << 24, bool)
    is_indexed[
        slice(None) if only is None else [int.from_bytes(trigram) for trigram in only]
    ] = True
    pairs = []
    for start in range(0, max(len(data), 1), _BYTES_PER_STEP):
        codes = data[start : start + _BYTES_PER_STEP + 2].astype(np.int32)
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        positions = np.flatnonzero(is_indexed[trigrams])
        doc_indices = np.searchsorted(offsets, start + positions, "right") - 1
        hits = pa.table(
            {
                "trigram": trigrams[positions],
                "row_no": block["row_no"].take(doc_indices),
            }
        )
        pairs.append(
            aggregate_entries(
                hits.filter(start + positions + 3 <= offsets[doc_indices + 1]),
                ["trigram", "row_no"],
            )
        )
    postings = aggregate_entries(
        pa.concat_tables(pairs), ["trigram"], rows=("row_no", "distinct")
    ).sort_by("trigram")
    return postings.append_column("block", pa.repeat(block["block"][0], len(postings)))


def _matching_rows_sql(query: Query) -> str:
    """Build a SQL expression for the rows matching ``query``, given a ``postings`` map from trigram to rows."""
    if isinstance(query, bytes):
        return f"coalesce(postings[{int.from_bytes(query)}], array())"
    function = "array_intersect" if isinstance(query, AllOf) else "array_union"
    return reduce(
        lambda left, right: f"{function}({left}, {right})",
        map(_matching_rows_sql, query.parts),
    )
