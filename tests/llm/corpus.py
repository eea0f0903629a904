"""Small test corpora and brute-force reference helpers. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "ne",
    "bor",
    "shi",
    "da",
    "pel",
    "gu",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random pseudowords, averaging eight words per sentence."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.125) for word in words)


def make_edge_case_documents(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering null, empty, blank, Unicode and very long text, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "É\u00a0é Ω \U0001f600 \x00 İ",
        "x" * 30_000,
    ]
    texts.append(generate_text(random.Random(first_id), 30_000))
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (first_id - 1, "said TWICE"),
        (first_id - 1, "said TWICE"),
        (None, "has no id"),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
