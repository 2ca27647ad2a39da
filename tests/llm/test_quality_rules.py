from collections import Counter
from itertools import zip_longest

from almoner.llm.quality_rules import QualityThresholds, apply_quality_rules
from almoner.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.comparing import physical_plan
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    sliding_windows,
    words,
)


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    repeated = {
        start + offset
        for start, window in enumerate(sliding_windows(tokens, 3))
        if counts[window] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_metrics_match_reference_and_use_no_python_udfs(spark):
    repeated_passage = random_text("half", 15)
    texts = [
        *(
            random_text(size, size, vocab_size)
            for size in (1, 2, 3, 4, 49, 50, 300)
            for vocab_size in (1, 6, 900)
        ),
        f"{repeated_passage} {random_text('other', 30)} {repeated_passage}",
        f"{repeated_passage} {random_text('other', 29)} {repeated_passage}",
        "a|b <c> #1\n\n\na|b <c> #1\n \n \na|b <c> #1\r\n100% & $*",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = apply_quality_rules(documents(spark, rows))
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    expected = Counter(
        (*row[:2], "clash", *reference_quality_metrics(row[1])) for row in rows
    )
    assert row_multiset(result, "doc_id", "text", "size", *columns) == expected
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Pandas", "InArrow")
    )


def test_removes_per_host_boilerplate_and_rejects_documents_with_too_little_text_left(
    shuffling,
):
    footer = "Page {} of  the\tSHOP"
    terms = random_text("terms", 70)
    mirrored = random_text("mirrored", 60)
    rows = [
        *[
            (
                i,
                f"{random_text(i, 60)}\n\n {footer.format(i * 50)}\r\n{terms}",
                "en",
                None,
            )
            for i in range(3)
        ],
        (3, f"{terms}\npage 7 of the shop\nonly this", "en", None),
        (4, f"{random_text(4, 60)}\n{footer.format(1)}", "en", "other"),
        *[(i, mirrored, "en", None) for i in range(5, 10)],
        *[
            (
                i,
                f"{random_text(i, 60)}\n{'rare on a large host' * (i < 13)}",
                "en",
                "large",
            )
            for i in range(10, 20)
        ],
    ]
    thresholds = QualityThresholds(max_line_documents=2)
    result = apply_quality_rules(documents(shuffling, rows), limits=thresholds)
    expected = [
        *[(i, f"{random_text(i, 60)}\n", 2, False, True) for i in range(3)],
        (3, "only this", 2, True, False),
        *[(i, random_text(i, 60), 1, False, True) for i in range(10, 13)],
        *[(*row[:2], 0, False, True) for row in rows[4:10] + rows[13:]],
    ]
    assert row_multiset(
        result, "doc_id", "text", "n_lines_removed", "depleted", "kept"
    ) == Counter(expected)


def test_removes_repeated_footers_regardless_of_host_size(spark):
    footers = (
        ["\nall rights reserved."] * 300
        + ["\njust over the limit"] * 11
        + ["\njust at the limit"] * 10
    )
    # Name the synthetic pages with letters because line normalization treats all numbers as equal.
    pages = [
        "page " + "".join(chr(ord("a") + int(digit)) for digit in str(i))
        for i in range(40_000)
    ]
    texts = [
        page + footer for page, footer in zip_longest(pages, footers, fillvalue="")
    ]
    result = apply_quality_rules(
        documents(spark, [(i, text, "en", "large") for i, text in enumerate(texts)])
    )
    expected = [
        *[(page, 1) for page in pages[:311]],
        *[(text, 0) for text in texts[311:]],
    ]
    assert row_multiset(result, "text", "n_lines_removed") == Counter(expected)


def test_bloom_filter_fallback_gives_same_results_when_removals_exceed_broadcast_limit(
    spark, shuffling
):
    rows = [
        *[
            (i, random_text(i, 60) + "\nshare this page" * (i % 3 == 0))
            for i in range(90)
        ],
        *edge_case_rows(),
    ]
    shuffling.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    bloom_result, baseline = (
        apply_quality_rules(documents(session, rows)) for session in (shuffling, spark)
    )
    assert "bloom_block" in physical_plan(bloom_result)
    assert row_multiset(bloom_result, "*") == row_multiset(baseline, "*")
