"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.frames import create_local_df
from tests.helpers import get_executed_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünïcode İ K ẞ 語 😀 no break space\u0085next",
    "line\nline\r\nline\n\n \n \nline",
    "nul\x00byte and\x1fseparator",
    "# * $ % & | < > it's 100%!!",
    "x" * 30_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, length: int, vocab_size: int = 500, prefix: str = "w"
) -> list[str]:
    return [f"{prefix}{int(vocab_size ** rng.random())}" for _ in range(length)]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(ids, texts) if ids else enumerate(texts)
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named string columns, plus some whose names need escaping or could collide with an operator's own."""
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in {"row", "document", "col", "a.b `c", *names}
        ],
    )


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
