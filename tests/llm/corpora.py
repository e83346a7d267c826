"""Small test corpora. All texts, languages, sources and corrupted values are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlore.llm.tokenizing import resolve_vocabulary_path
from cartlore.operators.lineage import materialize

SYLLABLES = {
    "en": "th he in er an re on st ing ly wh ou".split(),
    "de": "sch ung ei ch keit ver ä ü pf tz ß ge".split(),
    "fr": "eau oi é è que ç ment eux ai ier ê vi".split(),
}

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "row_key",
    "document",
    "lines",
    "kept",
    "size",
    "node",
    "language",
    "count",
    "ids",
    "a.b",
    "x y",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two  words ",
    " lead and trail \n",
    "it's they'll  \n\n  x  y  z 　 \x1c\x85 end  ",
    "ÀÉ İ ß ǅ 🙂🙂 中文没有空格 ▁ ▁▁x \x00 nul",
    "a <|endoftext|> b  <|endoftext|>\n <s> </s> <0x41>",
    "a a a a a a a\na a a a a a a\n\n\n# $ % & | < > *",
    "x" * 3000 + " " * 200 + "ab" * 900,
]


@cache
def _vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng = Random(language)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(3000)
    ]
    return words, list(accumulate(1 / rank for rank in range(3, len(words) + 3)))


def generate_text(seed: object, n_words: int = 120, language: str = "en") -> str:
    """Generate synthetic text with Zipf-like word frequencies and about twenty words per line."""
    rng, (vocabulary, cum_weights) = Random(str(seed)), _vocabulary(language)
    words = rng.choices(vocabulary, cum_weights=cum_weights, k=n_words)
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, unusual and very long texts, duplicates, and one id with two texts."""
    rows = [(9000 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-(2**63), generate_text("long", 30_000), "en", None),
        (2**63 - 1, generate_text("last"), None, "odd"),
    ]
    rows += [(None, generate_text("nameless"), "en", "odd"), (None, None, None, None)]
    return (
        rows
        + [(9100, generate_text("twice"), "en", "odd")] * 2
        + [(9100, generate_text("namesake"), "en", "odd")]
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Materialize ``(doc_id, text, lang, source)`` rows, adding ``n_chars`` and columns that test name collisions."""
    df = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string"
    ).coalesce(3)
    extra_columns = (F.lit(name).alias(name) for name in CLASHING_NAMES)
    return materialize(
        df.select("*", F.length("text").cast("long").alias("n_chars"), *extra_columns)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(None)))


def plain_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, for comparisons that ignore order but count duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
