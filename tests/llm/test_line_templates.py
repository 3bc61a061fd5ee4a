"""Tests for detecting and dropping recurring line templates, using synthetic log lines."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df
from tunemill.llm.corpus import read_table
from tunemill.llm.line_templates import (
    TemplateRule,
    documents_without_templates,
    drop_template_lines,
    template_lines,
)


def reference_template_lines(
    texts: dict[int, str], rule: TemplateRule
) -> set[tuple[int, int]]:
    """Return the `(doc_id, line_no)` pairs to drop, computed line by line in plain Python."""
    fields_by_line = {}
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            tokens = re.findall(r"\S+", line, re.ASCII)
            masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
            leaf = len(tokens), *masked[: rule.depth]
            normalized = masked if any(map(str.isalpha, "".join(masked))) else tokens
            fields_by_line[doc_id, line_no] = [
                (leaf, position, token) for position, token in enumerate(normalized)
            ]
    support = Counter(field for fields in fields_by_line.values() for field in fields)
    lines_by_template = defaultdict(set)
    for line, fields in fields_by_line.items():
        recurring = [field for field in fields if support[field] >= rule.min_documents]
        min_constants = math.ceil(len(fields) * rule.constant_percent / 100)
        if len(recurring) >= min_constants > 0:
            cutoff = sorted((support[field] for field in recurring), reverse=True)[
                min_constants - 1
            ]
            lines_by_template[
                tuple(field for field in recurring if 2 * support[field] > cutoff)
            ].add(line)
    frequent_groups = (
        lines
        for lines in lines_by_template.values()
        if len(dict(lines)) >= rule.min_documents
    )
    return set().union(*frequent_groups)


@pytest.fixture(scope="module")
def pages(spark):
    """Build twelve documents, each with two unique lines between three template lines."""
    names = ["ann"] * 5 + random_words("names", 7)
    return make_documents_df(
        spark,
        [
            f"Page {n} of 12\n{random_text(n)}\nPosted by {name} in the forum on 2024-01-{n}\n\n"
            f"Posted by {random_text(n, 6)}\n  All rights\treserved.{' ' * n}\r"
            for n, name in enumerate(names)
        ],
    )


def test_variable_fields_become_wildcards(pages, no_broadcasts):
    templates = {
        0: "Page <*> of <*>",
        2: "Posted by <*> in the forum on <*>",
        5: "All rights reserved.",
    }
    expected = [
        (n, line_no, t, 12, 0) for n in range(12) for line_no, t in templates.items()
    ]
    assert_rows_equal(template_lines(pages), expected)


def test_preserves_non_template_lines(pages):
    expected = [
        (n, f"{random_text(n)}\n\nPosted by {random_text(n, 6)}", 3) for n in range(12)
    ]
    assert_rows_equal(drop_template_lines(pages), expected)
    unchanged_row = (*pages.orderBy("doc_id").first(), 0)
    assert_rows_equal(
        drop_template_lines(pages, keep_first=True), [unchanged_row, *expected[1:]]
    )


def test_template_frequency_counts_distinct_documents(spark):
    texts = ["la la\n" * 20, "la la", *(f"| {n} | {n * n} |\n-----" for n in range(3))]
    cleaned = drop_template_lines(
        make_documents_df(spark, texts), TemplateRule(min_documents=3)
    )
    assert collect_column_by_id(cleaned, "text") == [
        *texts[:2],
        "| 0 | 0 |",
        "| 1 | 1 |",
        "| 2 | 4 |",
    ]


def test_handles_edge_case_rows(spark):
    long_line = random_text("long", 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, "twice")] * 2,
        (None, "twice"),
        (11, long_line),
        (12, f"{long_line}\n" + "gone\nkept\n" * 50_000),
        (13, "gone"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    cleaned = drop_template_lines(docs, TemplateRule(min_documents=2))
    assert collect_column_by_id(cleaned, "text") == [
        *EDGE_CASE_TEXTS,
        "twice",
        "",
        "kept\n" * 50_000,
        "",
    ]
    assert set(cleaned.columns) == set(docs.columns) and cleaned.first().line == "line"
    assert_rows_equal(drop_template_lines(docs.limit(0)), [])


def test_sample_documents_match_reference(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    lines_to_drop = reference_template_lines(texts, TemplateRule())
    expected = []
    for doc_id, text in texts.items():
        retained_lines = [
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in lines_to_drop
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert len(lines_to_drop) > 100
    assert_rows_equal(documents_without_templates(spark, sample_dir), expected)
