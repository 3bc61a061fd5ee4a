"""Tests for Merkle tree equality, similarity and edit location."""

import hashlib
import re

from pyspark.sql.functions import col

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, make_df
from tunemill.llm.merkle import fingerprint, tree_similarity, locate_edits, merkle_tree

LINES = [
    f"{random_text(number, 5)}. {random_text(-number, 4)}!\n" for number in range(1, 81)
]


def hash_node(level: str, *content: str) -> str:
    return hashlib.sha256(" ".join([level, *content]).encode()).hexdigest()[:32]


def reference_root_hash(text: str | None) -> str:
    sections = [[]]
    for paragraph in filter(None, re.split(r"(?<=\n)(?=[^\r\n])", text or "")):
        sentences = filter(
            None, re.findall(r"[^.!?。]*[.!?。]*\s*", paragraph, re.ASCII)
        )
        sections[-1].append(
            hash_node("paragraph", *(hash_node("sentence", s) for s in sentences))
        )
        if paragraph.endswith(("\n\n", "\n\r\n")) or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "root", *(hash_node("section", *section) for section in sections if section)
    )


def test_root_hashes_match_reference_and_distinguish_texts(spark):
    similar_texts = [
        "a. b",
        "a.  b",
        "a.\nb",
        "a.\n\nb",
        "a.\r\n\r\nb",
        "\na. b",
        "a. b\n",
        "b. a",
        "...a",
    ]
    texts = [*EDGE_CASE_TEXTS, *similar_texts, "".join(LINES), "".join(LINES[::-1])]
    trees = fingerprint(with_conflicting_columns(make_documents_df(spark, texts)))
    roots = collect_column_by_id(trees.select("doc_id", "tree.root"), "root")
    assert roots == [reference_root_hash(text) for text in texts]
    assert roots[0] == roots[1] and len(set(roots)) == len(texts) - 1


def test_fingerprint_preserves_rows_and_avoids_python_udfs(spark):
    docs = make_df(spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, "a")])
    trees = fingerprint(docs.repartition(2))
    assert trees.count() == 3 and trees.select("tree").distinct().count() == 1
    assert "Python" not in get_physical_plan(trees)
    assert fingerprint(docs.limit(0)).collect() == []


def test_insertion_changes_only_enclosing_section(spark):
    texts = ["".join(LINES), "".join([*LINES[:3], "new\n", *LINES[3:]])]
    old, new = collect_column_by_id(
        fingerprint(make_documents_df(spark, texts)), "tree"
    )
    assert len(old.sections) > 4
    assert len({s.hash for s in old.sections} - {s.hash for s in new.sections}) <= 1
    assert sum(section.n_chars for section in new.sections) == len(texts[1])


def test_similarity_counts_shared_sentences(spark):
    pairs = [
        ("a. b. ", "a. b. "),
        ("a. b. c. ", "a. b. d. "),
        ("a. b. ", "b. a. "),
        ("a", None),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate([*pairs, (None, "")])]
    pairs_df = make_df(spark, "doc_id int, one string, other string", rows)
    result = pairs_df.withColumn(
        "x", tree_similarity(merkle_tree(col("one")), merkle_tree(col("other")))
    )
    assert collect_column_by_id(result, "x") == [1, 2 / 5, 2 / 3, 0, 1]


def test_edits_are_located_in_both_versions(spark):
    edited = [
        *LINES[:10],
        "😀 inserted\n",
        *LINES[10:40],
        "changed\n",
        *LINES[41:],
        LINES[0],
    ]
    old = make_documents_df(spark, ["".join(LINES), "same", None, "a\nb\n", "gone"])
    new = make_documents_df(spark, ["".join(edited), "same", "born", "b\na\n"])
    new = new.union(
        make_df(spark, "doc_id long, text string", [(1, "same"), (None, "no id")])
    )

    def get_span(lines: list[str], line_no: int) -> tuple[int, int]:
        return len("".join(lines[:line_no])), len(lines[line_no])

    expected = [
        (0, "removed", *get_span(LINES, 40)),
        *(
            (0, "added", *get_span(edited, line_no))
            for line_no in (10, 41, len(edited) - 1)
        ),
        (2, "added", 0, 4),
        (4, "removed", 0, 4),
    ]
    assert_rows_equal(
        locate_edits(fingerprint(old), fingerprint(with_conflicting_columns(new))),
        expected,
    )
    assert_rows_equal(
        locate_edits(fingerprint(old.limit(0)), fingerprint(new.limit(0))), []
    )
