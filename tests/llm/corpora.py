"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from skillatlas.sources.tables import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "size",
    "draw",
    "rank",
    "score",
    "identity",
    "others",
    "length",
    "id",
    "target",
    "weight",
    "shard",
    "range",
    "ids",
    "piece",
    "fit",
    "a.b",
    "_lookup_source",
    "col",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "naïve Ünï 😀 \ufeff\x00 漢字\u00a0x\u2003y",
    "a" * 5_000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "or", "in", "ve"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(id, text)`` or ``(id, text, source)`` tuples."""
    document_rows = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, document_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("a map"))


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]], ids: list
) -> list:
    """Label each node with the smallest non-null ID in its connected component."""
    components = {node: {node} for node in range(num_nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    reachable_ids = (
        [ids[n] for n in components[node] if ids[n] is not None]
        for node in range(num_nodes)
    )
    return [min(member_ids, default=None) for member_ids in reachable_ids]
