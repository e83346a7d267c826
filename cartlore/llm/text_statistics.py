"""Word, character and repetition counts for a text, using only Spark's built-in functions.

All statistics are computed per row, in near-linear time in the text length, and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlore.llm.corpus import WORD_PATTERN


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def _index_range(count: Column) -> Column:
    return F.slice(
        F.sequence(F.lit(0), F.greatest(count, F.lit(0))),
        1,
        F.greatest(count, F.lit(0)),
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Trigrams are compared by 64-bit hash."""

    def count_covered_words(trigrams: Column) -> Column:
        repeats = F.filter(
            _index_range(F.size(trigrams) - 1),
            lambda i: trigrams[i]["hash"] == trigrams[i + 1]["hash"],
        )
        starts = F.flatten(
            F.transform(
                repeats,
                lambda i: F.array(trigrams[i]["start"], trigrams[i + 1]["start"]),
            )
        )
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = F.arrays_zip(
            hashes.alias("hash"), _index_range(F.size(hashes)).alias("start")
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, _evaluate_once(F.sort_array(trigrams), count_covered_words)
        ).otherwise(0)

    starts = _index_range(F.size(words) - 2)
    return _evaluate_once(
        F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
        count_from_hashes,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    Fields:
        n_words: words.
        word_chars: code points within words.
        n_symbols: characters from ``#*$%&|<>``.
        n_letters: letters, including combining marks.
        n_capitals: uppercase letters.
        n_lines: lines that contain a word.
        n_dup_lines: those lines that duplicate an earlier one.
        n_repeat_words: words covered by a repeated trigram, including its first occurrence.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(text, "#*$%&|<>"),
            "n_letters": F.length(text)
            - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            content_lines, lambda lines: build_stats(words, lines)
        ),
    )
