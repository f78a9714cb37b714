"""Helpers for building small test corpora. All texts are synthetic."""

import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "It's  two   spaces,\n\nthey've gone \n",
    "ÉCOLE école e\u0301cole ΟΔΟΣ İstanbul ß ﬁ",
    "no\u00a0break \u00a0 em\u2003space \u3000wide \x85next \x1cseparator \x00nul \ufeffmark",
    "漢字かな交じり文 😀😀 👩\u200d👩\u200d👧 \U000e0041 ▁marked▁▁ ٣٤٥",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41>",
    "x" * 3000 + " " * 3000 + "ab" * 1500 + "=" * 777,
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "predicted",
        "kept",
        "group",
        "point",
        "identity",
        "document",
        "secrets",
        "place",
    ),
    *(
        "length",
        "start",
        "piece",
        "ids",
        "n_tokens",
        "n_words",
        "label",
        "cell",
        "block",
        "row",
    ),
)


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random words mixed with common stop words."""
    parts = []
    for position in range(1, num_words + 1):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        word = (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.25
            else random_word
        )
        separator = ".\n" if position % 45 == 0 else ". " if position % 15 == 0 else " "
        parts.append((word.title() if position % 15 == 1 else word) + separator)
    return "".join(parts).rstrip()


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns = {"lang": ["en"] * len(texts), "source": ["web"] * len(texts)} | columns
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table)).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("the caller's"))
    )


def build_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return edge-case and extra texts with unique IDs, then rows with null and duplicate IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [
        *rows,
        (None, "a row without an id"),
        rows[4],
        (5, "another text under a used id"),
    ]


def create_edge_case_documents_df(
    spark: SparkSession, rows: Sequence[tuple]
) -> DataFrame:
    ids, texts = zip(*rows, strict=True)
    nulls = [None] * len(rows)
    return add_conflicting_columns(
        create_documents_df(spark, texts, ids, lang=nulls, source=nulls)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
