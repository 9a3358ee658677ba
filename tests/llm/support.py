"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """
    row_hash row rank id key content range run place kept group fingerprint component score ids
    n_tokens posteriors rate copies draw queue start end shard bytes chunk trigram host path rule
    weight weighed n_words n_features vector block bounds cluster distance table cell tile bucket n
""".split()


def random_text(rng: random.Random, n_words: int, alphabet: str = "aeioulnrst") -> str:
    """Generate random words. Short words repeat often and long ones rarely."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes null, empty, blank, long and non-ASCII text, duplicate rows, and null, duplicate and
    boundary ids.
    """
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    texts = [None, "", " \t\r\n\v\f", "x", "ΟΔΟΣ İ ß 😀\u00a0漢\0字"]
    texts += [random_text(rng, 60_000), "y" * 300_000]
    return [
        *enumerate(texts, first_id),
        *[(first_id - 1, duplicate_text)] * 2,
        (first_id - 1, random_text(rng, 5)),
        (None, duplicate_text),
        (None, random_text(rng, 20)),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, duplicate_text),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and ``CLASHING_COLUMNS``."""
    docs = make_df(spark, f"doc_id long, text string{extra_schema}", rows)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("unrelated")))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding`` and ``CLASHING_COLUMNS``."""
    vectors = make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return vectors.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("unrelated")))


def make_invalid_vectors(dimensions: int, first_id: int = 10_000) -> list[tuple]:
    """Return rows whose vector is null, empty, too long, or has a null or non-finite element."""
    non_finite_vectors = (
        [value, *[0.5] * (dimensions - 1)]
        for value in [None, math.nan, math.inf, -math.inf]
    )
    return list(
        enumerate([None, [], [0.5] * (dimensions + 1), *non_finite_vectors], first_id)
    )


def make_large_text(n_bytes: int = 20 * 2**20) -> str:
    """Repeat one paragraph until the text exceeds ``n_bytes``."""
    paragraph = random_text(random.Random(20), 999) + "\n"
    return paragraph * (n_bytes // len(paragraph) + 1)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
