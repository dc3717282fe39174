"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerolake.sources.tables import create_local_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket component component_id digest document ids keep_id kept label line_no "
    "n_tokens node probability rank score tokens"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "it's  they're 'll ''s\n's 'S don't'",
    "a  \nb  　c\x1c\x85d  ",
    "<|endoftext|>",
    "one  <|endoftext|>'s two<|endoftext|><|endoftext|> <|endoftext",
    "|> ñandú 東京タワー \U0001f6eb\U0001f6eb é ½ ١٢٣ \x00�",
    "a" * 301 + " " + "=" * 130 + "1234567890" * 9,
]

_SYLLABLES = "ba do fi gu ke lo mi na po ru sa ti vo we xu za".split()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_words(count: int, seed: object) -> list[str]:
    """Generate random synthetic words that rarely repeat."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(make_words(word_count, seed))


def make_near_duplicate(text: str, edit_count: int, seed: object) -> str:
    """Create a near duplicate by randomly replacing, deleting or inserting words."""
    rng = random.Random(str(seed))
    words = text.split()
    for word in make_words(edit_count, f"edit {seed}"):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[word], [], [word, words[position]]]
        )
    return " ".join(words)


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(
        spark,
        (dict(zip(DOCUMENT_SCHEMA, row, strict=True)) for row in rows),
        DOCUMENT_SCHEMA,
    )


def make_labels(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    rows = ({"doc_id": doc_id, "label": label} for doc_id, label in enumerate(labels))
    return create_local_df(spark, rows, {"doc_id": "bigint", "label": "int"})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], lit("theirs"))
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
