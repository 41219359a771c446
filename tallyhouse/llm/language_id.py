"""Language identification using prediction by partial matching (PPM): pick the language with the shortest code length.

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context it was seen
in, after an escape from each longer one (method C with exclusion; Moffat, 1990). The counts are frozen after training,
so a code length depends only on the text.

A tree node is packed into an integer key: a leading 1 bit, followed by the context bytes and the predicted byte.
Dropping the last byte gives the node's context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, log2

from tallyhouse.llm.batches import Batches, byte_view, map_batches
from tallyhouse.llm.corpus import doc_text, select_id_and_text
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.wide_rows import ensure_min_parallelism

UNDETERMINED = "und"
MAX_ORDER = 6

_BYTES_PER_STEP = 2 << 20


class ContextTree:
    """Frozen PPM counts for one language. ``nodes`` must be sorted ascending and include every suffix of each node."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        self._nodes = nodes
        self._counts = counts
        self._order = order
        self._contexts, starts, self._escapes = np.unique(
            nodes >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(counts, starts) + self._escapes
        # An escape excludes the bytes seen in its context, so their counts are dropped from the next shorter context.
        suffix_counts = np.zeros_like(counts)
        for length in range(2, order + 2):
            at_level = nodes >> 8 * length == 1
            suffix_counts[at_level] = counts[
                np.searchsorted(nodes, _node_key(nodes[at_level], length - 1))
            ]
        self._ruled_out = np.add.reduceat(suffix_counts, starts)

    def __len__(self) -> int:
        return len(self._nodes)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        for length in range(self._order + 1, 0, -1):
            nodes = _node_key(ngrams[pending], length)
            context_idx, context_found = _search_sorted(self._contexts, nodes >> 8)
            node_idx, node_found = _search_sorted(self._nodes, nodes)
            count = np.where(
                node_found, self._counts[node_idx], self._escapes[context_idx]
            )
            bits[pending] += np.log2(
                np.where(
                    context_found, (self._totals[context_idx] - excluded) / count, 1
                )
            )
            excluded = np.where(context_found, self._ruled_out[context_idx], 0)[
                ~node_found
            ]
            pending = pending[~node_found]
        bits[pending] += np.log2(256 - self._escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text, with one row per language."""
        bits = np.zeros((len(self.trees), len(texts)))
        for text_idx, ngrams in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
            for lang_bits, tree in zip(bits, self.trees.values(), strict=True):
                lang_bits[text_idx[starts]] += np.add.reduceat(
                    tree.code_lengths(distinct)[indices], starts
                )
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Count contexts of up to ``order`` bytes in all texts labelled with a ``lang``. Rows are not deduplicated.

    The model is shipped to every task, so it is capped at ``max_nodes`` nodes of about 50 bytes each. Above that, the
    nodes that are rarest within their language are pruned, and their bytes are encoded in shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for _, ngrams in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": distinct,
                            "count": counts,
                        }
                    )

    labelled = ensure_min_parallelism(
        docs.select(col("lang").cast("string").alias("lang"), doc_text()).dropna()
    )
    ngrams = map_batches(labelled, count_ngrams, "lang string, gram long, count long")
    ngrams = ngrams.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    suffixes = array(
        *[col("gram") % 256**length + 256**length for length in range(1, order + 2)]
    )
    nodes = (
        ngrams.withColumn("node", explode(suffixes))
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )
    table = (
        _prune_nodes(materialize(nodes, "contexts"), max_nodes)
        .toArrow()
        .sort_by("node")
    )

    def build_tree(lang: str) -> ContextTree:
        lang_nodes = table.filter(pc.equal(table["lang"], lang))
        return ContextTree(
            lang_nodes["node"].to_numpy(), lang_nodes["count"].to_numpy(), order
        )

    return LanguageModel(
        order,
        {
            lang: build_tree(lang)
            for lang in sorted(pc.unique(table["lang"]).to_pylist())
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the language's posterior probability under a uniform prior. Ties go to the language that sorts first.
    A text with no letters, including a null or empty one, gets ``und`` with score 0 and a null ``bits_per_byte``. So
    does every text if the model has no languages.
    """

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_predict_languages(batch["text"], model)}
            )

    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return map_batches(select_id_and_text(docs), predict_batches, schema)


def _predict_languages(
    texts: pa.Array, model: LanguageModel
) -> dict[str, np.ndarray | pa.Array]:
    bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
    min_bits = bits.min(axis=0)
    identified = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.trees)
    return {
        "lang_pred": pa.array([UNDETERMINED, *model.trees]).take(
            np.where(identified, bits.argmin(axis=0) + 1, 0)
        ),
        "score": np.where(identified, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=~identified,
        ),
    }


def _prune_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Keep the top frequency buckets that fit. A suffix is never rarer than its node, so trees stay suffix-closed."""
    sizes = materialize(
        nodes.groupBy("lang").agg(F.sum("count").alias("size")), "languages"
    )
    bucketed = nodes.join(sizes, "lang").withColumn(
        "grade", floor(8 * log2(col("size") / col("count")))
    )
    buckets = sorted(bucketed.groupBy("grade").count().collect())
    totals = accumulate(n_nodes for _, n_nodes in buckets)
    cutoff = max(
        (
            bucket
            for (bucket, _), total in zip(buckets, totals, strict=True)
            if total <= max_nodes
        ),
        default=-1,
    )
    return bucketed.where(col("grade") <= cutoff).select("lang", "node", "count")


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of text indices and n-grams of ``order + 1`` bytes. Texts are left-padded with newlines."""
    _, offsets = byte_view(texts)
    padded, _ = byte_view(pc.binary_replace_slice(texts, 0, 0, "\n" * 7))
    for start in range(0, offsets[-1], _BYTES_PER_STEP):
        end = min(start + _BYTES_PER_STEP, offsets[-1])
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, end))
        )
        windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
        yield text_idx, windows[np.arange(start, end) + 7 * text_idx].astype(
            np.int64
        ) & (256 ** (order + 1) - 1)


def _node_key(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the node key for the last ``length`` bytes of each n-gram."""
    return (ngrams & (256**length - 1)) | 256**length


def _search_sorted(
    sorted_keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, targets), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == targets
