"""Small edge-case tables for the corpus tests. All texts, insults and addresses are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from math import inf, nan

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row _row _finding _first _key _parts _salt _word _bits a.b content count digest doc draw "
    "hash key label length line lot part piece rank rate shard size toxicity"
).split()

INSULTS = ["blorgface", "snivelwort", "grumbuckle"]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    words.insert(
        rng.randrange(num_words), rng.choice(INSULTS) + rng.choice(["", "s", "!"])
    )
    return " ".join(words)


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    words = text.split(" ")
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and ids, exact and near duplicates, and long texts."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    line = "All rights are reserved by nobody."
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "Één woord"),
        (4, "één WOORD"),
        (5, "Één  WOORD\n"),
        (6, "no break \x00 \x1f 😀 <|endoftext|>"),
        (7, base),
        (7, base),
        (-8, base.replace(" ", "\t ")),
        (9, replace_words(base, 100)),
        (10, replace_words(base, 20, 60, 100, 140)),
        (11, replace_words(base, *range(5, 200, 10))),
        (None, f"{generate_text(3, 30)} {passage}\n{line}"),
        (None, generate_text(4, 50)),
        (12, f"{passage}\n  {line.upper()}\r\n{line}\nshort\n"),
        (12, f"short\n{generate_text(5, 34)}"),
        (2**40, f"{line}\nshort\n{line}"),
        (13, line),
        (14, "again " * 80),
        (15, f"{generate_text(6, 30_000)} {passage}"),
        (16, "x" * 5000 + "a"),
        (17, "x" * 5000 + "b"),
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    labelled = [
        (n, generate_text(n, 40) if n % 4 else generate_toxic_text(n, 40))
        for n in range(100, 400)
    ]
    sources = ["web", "web", "Books", None, "código", ""]
    rng = random.Random(0)
    vectors = [
        (n, [rng.choice([-0.5, 0, 0.3]) for _ in range(3)], None)
        for n in range(-50, 120)
    ]
    invalid_vectors = [None, [None, 1, 1], [nan, 1, 1], [1, -inf, 1]]
    return {
        "documents": [
            (doc_id, text, None, sources[i % 6], None if text is None else len(text))
            for i, (doc_id, text) in enumerate(build_edge_case_texts() + labelled)
        ],
        "labels": [(n, None, int(n % 4 == 0)) for n, _ in labelled]
        + [
            (None, 1, 1),
            (0, 1, 1),
            (1, 1, 1),
            (100, 1, 0),
            (101, 1, None),
            (9999, 0, 1),
        ],
        "embeddings": vectors
        + [(150 + 50 * i, vector, 1) for i, vector in enumerate(invalid_vectors)]
        + [(None, [9, 9, 9], 0), vectors[50], vectors[51]],
        "pages": [
            (n, f"http://example.com/{n}", html) for n, html in build_edge_case_texts()
        ],
    }


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with all ``CLASHING_COLUMNS`` added."""
    return with_clashes(frame(spark, rows, "doc_id long, text string").repartition(3))


def with_clashes(table: DataFrame) -> DataFrame:
    return table.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def check_passthrough_and_collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Assert that ``CLASHING_COLUMNS`` passed through unchanged, then collect ``columns``."""
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CLASHING_COLUMNS)
    return collect_rows(table.select(columns))
