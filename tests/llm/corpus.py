"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENT_DDL = "doc_id bigint, text string"

# Edge cases that naive implementations mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Ünï Çödé 😀 no\xa0break\u2028here \x1cx \x00 İ",
    "\n\na\n\na\r\na\n \n \n",
    "x" * 70_000,
    "<|endoftext|> #*$%&|<> it's   spaced \n out ",
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_NAMES = (
    "doc digest key row name count slot block score kept offset partition fingerprint lines "
    "_doc_0 _key_0 _gone_0 _fields_0 odd.name"
).split()


def prose(rng: random.Random, words: int) -> str:
    """Generate text from random syllables, with a skewed word frequency distribution."""
    syllables = "ka lo mi ne su ra te vo pi du an el".split()
    syllable_counts = rng.choices([1, 2, 3, 4], k=words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_DDL)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_NAMES})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create edge-case documents with null and duplicate ids, duplicate rows and conflicting columns."""
    base_rows = list(enumerate(EDGE_CASE_TEXTS))
    extra_rows = [
        (None, "no id"),
        (None, None),
        (3, "the same id again"),
        *base_rows[2:5],
    ]
    return with_conflicting_columns(
        make_df(spark, base_rows + extra_rows, DOCUMENT_DDL)
    )
