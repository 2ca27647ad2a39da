"""Quality rules: per-document text metrics and removal of boilerplate lines repeated across a host's documents.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    select_keyed_documents,
    let,
    text_or_empty,
    unpack_row,
    pack_row,
    split_words,
)
from almoner.operators.lookups import join_lookup, join_with_bloom_filter
from almoner.sources.scratch import materialize_as_parquet

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches any whitespace within a line other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and the minimum text left after boilerplate removal."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_line_documents: int = 10
    min_chars_left: int = 100
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row of ``docs`` with boilerplate lines removed from ``text``, plus quality metrics and flags.

    Lines are normalised before comparison by lowercasing, replacing each number with 0 and collapsing whitespace. A
    line is boilerplate for a host if it appears in more than ``max_line_documents`` of its documents, regardless of the
    host's size. Identical texts count as one document, so mirrored content is left to deduplication.

    Added columns, all computed on the input text:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of ``#*$%&|<>``
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated trigram
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent repeated
    - ``n_lines_removed``; ``depleted``: line removal left less than ``min_chars_left`` or ``min_share_left``
    - ``kept``: neither ``base_failed`` nor ``depleted``

    Null or empty text has all-zero metrics, fails and is left unchanged. Null hosts are grouped as one host. Null ids
    and duplicate rows get no special handling. Other columns pass through unless their names collide with those above.
    """
    keyed_docs = select_keyed_documents(
        docs, host=F.col(host_column).cast("string"), row=pack_row()
    )
    joined = join_with_bloom_filter(
        keyed_docs.drop("text"),
        _find_boilerplate_lines(keyed_docs, limits),
        [*DOC_KEY_COLUMNS, "host"],
        "left",
    )
    text = text_or_empty("row.text")
    with_metrics = joined.withColumns(
        {"words": let(split_words(text), _word_metrics), **_character_metrics(text)}
    )

    n_words = F.col("words.total")
    n_repeats = F.col("words.repeated")
    removed_indices = F.col("removed_lines")
    failed = (n_words < limits.min_words) | (
        100 * n_repeats > limits.max_repeat_pct * n_words
    )
    depleted = F.coalesce("depleted", F.lit(False))
    return unpack_row(
        with_metrics,
        docs.columns,
        text=F.when(removed_indices.isNull(), F.col("row.text")).otherwise(
            _remove_lines(F.col("row.text"), removed_indices)
        ),
        n_words=n_words,
        word_chars="words.chars",
        n_symbols="n_symbols",
        n_dup_lines="n_dup_lines",
        n_repeat_words=n_repeats,
        base_failed=failed,
        kept=~failed & ~depleted,
        n_lines_removed=F.zeroifnull(F.array_size(removed_indices)).cast("bigint"),
        depleted=depleted,
    )


def _find_boilerplate_lines(
    keyed_docs: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the ``removed_lines`` indices and the ``depleted`` flag for each document that contains boilerplate."""
    lines = materialize_as_parquet(_hash_lines(keyed_docs))
    doc_frequencies = lines.groupBy("host", "line").agg(
        F.count_distinct("version").alias("documents")
    )
    boilerplate = doc_frequencies.where(F.col("documents") > limits.max_line_documents)

    matches = join_lookup(lines, boilerplate.select("host", "line"), ["host", "line"])
    by_document = matches.groupBy(*DOC_KEY_COLUMNS, "host", "text_chars").agg(
        F.collect_set(F.struct("no", "chars")).alias("lines")
    )
    chars_left = F.aggregate(
        "lines.chars", F.col("text_chars"), lambda acc, chars: acc - chars
    )
    depleted = (chars_left < limits.min_chars_left) | (
        chars_left < limits.min_share_left * F.col("text_chars")
    )
    return by_document.select(
        *DOC_KEY_COLUMNS,
        "host",
        F.col("lines.no").alias("removed_lines"),
        depleted.alias("depleted")
    )


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    def build_line_structs(lines: Column) -> Column:
        return let(
            F.length(F.array_join(lines, "")),
            lambda text_chars: F.transform(
                lines,
                lambda line, i: F.struct(
                    i.alias("no"),
                    F.xxhash64(line).alias("line"),
                    F.length(line).alias("chars"),
                    text_chars.alias("text_chars"),
                ),
            ),
        )

    normalised = F.regexp_replace(
        F.regexp_replace(F.lower("text"), "[0-9]+", "0"),
        _IRREGULAR_WHITESPACE_PATTERN,
        " ",
    )
    lines = F.transform(F.split(normalised, "\n"), lambda line: F.trim(line))
    return keyed_docs.select(
        *DOC_KEY_COLUMNS, "host", F.inline_outer(let(lines, build_line_structs))
    ).where(F.col("chars") > 0)


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)


def _character_metrics(text: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return {
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("bigint"),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ).cast("bigint"),
    }


def _word_metrics(words: Column) -> Column:
    n_repeats = F.when(
        F.size(words) > _REPEAT_NGRAM_SIZE, _count_repeated_words(words)
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("bigint").alias("total"),
        F.length(F.array_join(words, "")).cast("bigint").alias("chars"),
        n_repeats.cast("bigint").alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n) with no shuffle."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            starts = (ngrams[i - 1]["start"], ngrams[i]["start"])
            return F.array(
                *[
                    start + offset
                    for start in starts
                    for offset in range(_REPEAT_NGRAM_SIZE)
                ]
            )

        indices = F.sequence(F.lit(1), F.size(ngrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i]["phrase"] == ngrams[i - 1]["phrase"]
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return let(
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE), build_ngram
            )
        ),
        count_covered_words,
    )
