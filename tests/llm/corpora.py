"""Small synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "score size node group band row key tie ids window position block n_tokens words label target new".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text, drawing about a third of the words from a small set of stop words."""
    rng = random.Random(str(seed))
    stop_words = ["ta", "el", "on", "di", "um"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build documents from texts, (id, text) pairs or (id, text, source) triples, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = make_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(result: DataFrame) -> int:
    """Execute the query and return the total bytes written by the shuffles in its own plan."""

    def sum_shuffle_bytes(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    result.collect()
    return sum_shuffle_bytes(result._jdf.queryExecution().executedPlan())


def runs_python(result: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(result)))
