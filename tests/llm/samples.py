"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from stageloom.sources.small import create_literal_df
from tests.helpers import data_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their temporary columns, and one that needs quoting.
CLASHING_NAMES = (
    "key",
    "KEY_",
    "computed",
    "data",
    "spans",
    "path",
    "end",
    "root",
    "tie",
    "a.b",
)

_SYLLABLES = "ka lo mi ren tas vu nel dor pi sha wen gor é fü".split()


def generate_prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs with nulls, blanks, duplicates, ties, unusual characters and a very long text."""
    shared_text = generate_prose("shared", 150)
    return [
        (1, generate_prose(1, 300)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, "Word"),
        (6, "two  WORDS"),
        (
            7,
            "É İ ß\xa0ΟΔΟΣ 漢字 😀😀 \x00\x1c it's   we'll\n\n 12 <|endoftext|> é \x85x  ",
        ),
        (8, shared_text),
        (8, shared_text),
        (9, shared_text),
        (9, generate_prose(9, 40)),
        (None, generate_prose("no id", 60)),
        (None, None),
        (10, generate_prose(10, 60_000)),
        (11, "ab " * 500),
        (12, f"{generate_prose(12, 80)} {shared_text} {generate_prose(13, 80)}"),
        (-(2**63), generate_prose("least", 30)),
        (2**63 - 1, generate_prose("greatest", 30)),
    ]


def create_documents_df(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame with the ``CLASHING_NAMES`` columns, each set to its own name."""
    rows = [
        (
            doc_id,
            text,
            ["en", "de", None][n % 3],
            ["src0", "src1", None, "src8"][n % 4],
            None,
        )
        + CLASHING_NAMES
        for n, (doc_id, text) in enumerate(texts)
    ]
    schema = DOCUMENT_SCHEMA + "".join(f", `{name}` string" for name in CLASHING_NAMES)
    return create_literal_df(spark, rows, schema).repartition(n_partitions)


def preserves_other_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def corpus_dir(scale: str = "sf0.01") -> str:
    return data_dir(scale)


def read_corpus_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{corpus_dir(scale)}/{name}.parquet").to_pylist()


def read_corpus_texts() -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_corpus_table("documents")]


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
