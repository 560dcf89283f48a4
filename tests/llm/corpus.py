"""Small synthetic corpora for tests."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq

from tallyshed.llm.tables import SCHEMAS
from tests.samples import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    *"row suspect _key _salt digest count kept keep lines n_lines path epoch n_tokens".split(),
    *"score features label spans host rule queue size place text_hash component_id a.b".split(),
]


def make_random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate `num_words` space-separated random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls, blank and very long text, mixed case, and duplicate rows and IDs."""
    long_text = "\n".join(make_random_text(seed, 12) for seed in range(1000, 4000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, "ONE"),
        (6, "Ünï 𝔘 cöde line\nSecond Line Of It"),
        (7, "ünï 𝔘 cöde line\n  second line of it\r"),
        (8, long_text),
        (9, long_text + " end"),
        (10, make_random_text(10, 60)),
        (10, make_random_text(10, 60)),
        (11, make_random_text(11, 60)),
        (11, make_random_text(12, 60)),
        (-(2**63), make_random_text(13, 40)),
        (2**63 - 1, make_random_text(13, 40).upper()),
        (None, make_random_text(13, 40)),
        (None, make_random_text(14, 40)),
        (None, None),
        (12, "x" * 200_000),
        (13, "nul\0byte no\u00a0break <|endoftext|> 12 + 3"),
    ]


def with_conflicting_columns(df):
    """Add each column in `CONFLICTING_COLUMNS`, using its name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the given corpus tables as Parquet files and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    """Write the edge-case texts to a `documents` table, assigning each a unique ID."""
    rows = [
        (7 * index - 20, text, None, None, None)
        for index, (_, text) in enumerate(make_edge_case_documents())
    ]
    return write_corpus(folder, documents=rows)
