"""Replace personal data (PII) with surrogates consistently across a corpus, using only built-in Spark expressions."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from tallyhouse.llm.corpus import passthrough_columns, doc_text, unwrap, wrap
from tallyhouse.llm.entities import (
    GIVEN_NAMES,
    ENTITY_KINDS,
    normalize_mention,
    has_mention,
    classify_mention,
    mention_pattern,
)
from tallyhouse.llm.surrogates import (
    apply_mention_format,
    derive_seed,
    generate_surrogate,
    swap_given_name,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.wide_rows import compute_once


def replace_personal_data(
    docs: DataFrame, secret: bytes, given_names: Sequence[Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add a count per entity kind (``n_email``, ``n_phone``, etc.).

    All mentions of an entity get the same surrogate, each in its original format, and different entities get different
    ones. ``given_names`` has one list per script and gender, within which given names are swapped. Texts without PII
    are unchanged, and null texts stay null. The result is deterministic for a given corpus and secret.

    Documents containing PII are written to the shared scratch directory, and query plans expose values derived from
    the secret, so protect that directory and Spark's event logs like the corpus itself.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    df = wrap(docs)
    has_pii = has_mention(doc_text(), given_names)
    pii_docs = compute_once(
        df.where(has_pii), "pattern", mention_pattern(col("text"), given_names)
    ).select(
        monotonically_increasing_id().alias("row_no"),
        *passthrough_columns(df),
        regexp_extract_all("text", col("pattern"), 0).alias("mentions"),
        split("text", col("pattern")).alias("gaps"),
    )
    pii_docs = materialize(pii_docs, "private")
    mentions = pii_docs.select(
        "row_no", posexplode("mentions").alias("place", "mention")
    )
    replacements = mentions.join(
        _build_replacements(mentions, secret, given_names), "mention"
    )
    sorted_replacements = sort_array(
        collect_list(struct("place", "kind", "replacement"))
    ).alias("found")
    text = array_join(
        zip_with(
            "gaps", "found.replacement", lambda gap, repl: concat_ws("", gap, repl)
        ),
        "",
    )
    rewritten = pii_docs.join(
        replacements.groupBy("row_no").agg(sorted_replacements), "row_no"
    )

    unchanged = df.where(~has_pii).select(
        *passthrough_columns(df), "text", array().cast("array<string>").alias("kinds")
    )
    result = unchanged.union(
        rewritten.select(*passthrough_columns(df), text, "found.kind")
    )
    return unwrap(
        result,
        docs,
        **{
            f"n_{kind}": _count_occurrences(col("kinds"), kind) for kind in ENTITY_KINDS
        },
    )


def assign_surrogates(
    entities: DataFrame,
    secret: bytes,
    given_names: Sequence[Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``entity``) pair.

    Each round generates a candidate for every unassigned entity. A candidate is rejected if it collides with a real
    entity in the corpus or an assigned surrogate. If several entities share a candidate, the one that sorts first gets
    it. Names in ``given_names`` are the exception: they are swapped with one another instead.
    """
    kind, entity = col("kind"), col("entity")
    entities = entities.select("kind", "entity").distinct()
    entities = materialize(
        entities.withColumn("surrogate", swap_given_name(entity, given_names, secret)),
        "entities",
    )
    reserved = entities.select("kind", entity.alias("surrogate"))
    assigned = entities.where("surrogate IS NOT NULL")
    pending = entities.where("surrogate IS NULL")
    for attempt in map(lit, count()):
        if pending.isEmpty():
            return assigned
        seeded = compute_once(
            pending, "seed", derive_seed(kind, entity, attempt, secret)
        )
        candidates = compute_once(
            seeded, "surrogate", generate_surrogate(kind, entity, col("seed"), attempt)
        )
        valid = candidates.join(
            reserved.union(assigned.select("kind", "surrogate")),
            ["kind", "surrogate"],
            "left_anti",
        )
        accepted = materialize(
            valid.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")),
            "surrogates",
        )
        assigned = assigned.unionByName(accepted)
        pending = materialize(
            pending.join(accepted, ["kind", "entity"], "left_anti"), "entities"
        )


def _build_replacements(
    mentions: DataFrame, secret: bytes, given_names: Sequence[Sequence[str]]
) -> DataFrame:
    """Build a lookup table from each distinct ``mention`` to its ``kind`` and ``replacement``."""
    mention, kind = col("mention"), col("kind")
    surface_forms = (
        mentions.select("mention")
        .distinct()
        .withColumn("kind", classify_mention(mention))
    )
    surface_forms = materialize(
        surface_forms.withColumn("entity", normalize_mention(mention, kind)),
        "spellings",
    )
    assigned = surface_forms.join(
        assign_surrogates(surface_forms, secret, given_names), ["kind", "entity"]
    )
    replacement = apply_mention_format(mention, kind, col("entity"), col("surrogate"))
    return materialize(
        assigned.select("mention", "kind", replacement.alias("replacement")),
        "replacements",
    )


def _count_occurrences(values: Column, value: str) -> Column:
    return (size(values) - size(array_remove(values, value))).cast("long")
