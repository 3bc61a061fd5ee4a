"""Merkle trees of texts, in built-in expressions: equal roots mean equal texts.

The root hashes the sections, a section its paragraphs, and a paragraph its sentences. Every
character lies in exactly one sentence. A paragraph ends with its line. A section ends at a blank
line, and after one paragraph in eight, chosen by its hash: long texts thus get branches of modest
size, and an insertion leaves the later sections as they were.

A tree is `(root, sections)`, a section `(hash, n_chars, paragraphs)`, and a paragraph
`(hash, n_chars, sentences)`. Hashes are the first 128 bits of SHA-256, in hex.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from tunemill.llm.corpus import let, deduplicate_by_id

PARAGRAPH_PATTERN = r"[^\n]++[\r\n]*+|[\r\n]++"
SENTENCE_PATTERN = r"[^.!?。]++[.!?。]*+\s*+|[.!?。]++\s*+"
HASH_DIGITS = 32
# One hash in eight sorts before this.
SECTION_BOUNDARY_THRESHOLD = "2"


def _hash_node(level: str, content: Column) -> Column:
    """The hash of a text or of a list of hashes. The level keeps nodes of different depth apart."""
    return substring(sha2(concat_ws(" ", lit(level), content), 256), 1, HASH_DIGITS)


def _build_paragraph_node(text: Column) -> Column:
    sentences = regexp_extract_all(text, lit(SENTENCE_PATTERN), 0)
    return let(
        transform(sentences, lambda sentence: _hash_node("sentence", sentence)),
        lambda hashes: struct(
            _hash_node("paragraph", hashes).alias("hash"),
            length(text).alias("n_chars"),
            hashes.alias("sentences"),
        ),
    )


def _build_section_node(paragraphs: Column) -> Column:
    return struct(
        _hash_node("section", paragraphs["hash"]).alias("hash"),
        aggregate(paragraphs["n_chars"], lit(0), lambda a, b: a + b).alias("n_chars"),
        paragraphs.alias("paragraphs"),
    )


def _build_sections(texts: Column, paragraphs: Column) -> Column:
    def end_or_null(text: Column, place: Column) -> Column:
        is_end = (
            text.endswith("\n\n")
            | text.endswith("\n\r\n")
            | (paragraphs[place]["hash"] < SECTION_BOUNDARY_THRESHOLD)
            | (place == size(texts) - 1)
        )
        return when(is_end, place + 1)

    def cut_at(ends: Column) -> Column:
        def section(end: Column, number: Column) -> Column:
            start = coalesce(get(ends, number - 1), lit(0))
            return let(F.slice(paragraphs, start + 1, end - start), _build_section_node)

        return transform(ends, section)

    return let(array_compact(transform(texts, end_or_null)), cut_at)


def merkle_tree(text: Column) -> Column:
    """The tree of a whole text. Null counts as the empty text, which has a root but no sections."""
    sections = let(
        regexp_extract_all(coalesce(text, lit("")), lit(PARAGRAPH_PATTERN), 0),
        lambda texts: let(
            transform(texts, _build_paragraph_node),
            lambda nodes: _build_sections(texts, nodes),
        ),
    )
    return let(
        sections,
        lambda nodes: struct(
            _hash_node("root", nodes["hash"]).alias("root"), nodes.alias("sections")
        ),
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add the `tree` of each `text`, without a shuffle.

    Repeated rows and null ids stay. A column of that name is replaced, and all others kept. A null
    text has the tree of the empty one, a tree grows with its text, and an empty table stays empty.
    """
    return docs.withColumn("tree", merkle_tree(col("text")))


def tree_similarity(tree: Column, other: Column) -> Column:
    """1 for equal roots; else less: the distinct sentences that both trees hold, as a share.

    The share is of all their distinct sentences and, as one more difference, the root.
    """
    own, others = (
        flatten(flatten(side["sections"]["paragraphs"])["sentences"])
        for side in (tree, other)
    )
    share = size(array_intersect(own, others)) / (size(array_union(own, others)) + 1)
    return when(tree["root"] == other["root"], 1.0).otherwise(share)


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """The paragraphs in which two versions of `(doc_id, tree)` differ, found from the trees alone.

    Returns `(doc_id, change, start, n_chars)`: `change` is 'removed' or 'added', and `start` counts
    code points from 0 in the version that has the paragraph. Equal roots and equal sections are
    never opened. A paragraph that only moved is not reported, and a document that one side lacks
    counts as empty there. Rows without an id are ignored; of a repeated id one tree counts.
    """
    before, after = (
        deduplicate_by_id(side.select("doc_id", col("tree").alias(name)), content=name)
        for side, name in ((old, "removed"), (new, "added"))
    )
    trees = (
        before.join(after, "doc_id", "full")
        .where(~col("removed.root").eqNullSafe(col("added.root")))
        .unpivot("doc_id", ["removed", "added"], "change", "node")
        .withColumn("start", lit(0))
    )
    paragraphs = _unmatched_children(
        _unmatched_children(trees, "sections"), "paragraphs"
    )
    return paragraphs.select("doc_id", "change", "start", "node.n_chars")


def _unmatched_children(parents: DataFrame, level: str) -> DataFrame:
    """The children that the other version lacks; repeats of a hash pair off in order."""
    children = parents.select(
        "doc_id",
        "change",
        col("start").alias("parent_start"),
        posexplode(col("node")[level]).alias("place", "node"),
    ).withColumn("hash", col("node.hash"))
    siblings = Window.partitionBy("doc_id", "change", "parent_start").orderBy("place")
    start = (
        col("parent_start") + F.sum("node.n_chars").over(siblings) - col("node.n_chars")
    )
    repeats = Window.partitionBy("doc_id", "change", "hash").orderBy("start")
    return (
        children.repartition("doc_id")
        .withColumn("start", start)
        .withColumn("repeat", row_number().over(repeats))
        .withColumn(
            "versions", count("*").over(Window.partitionBy("doc_id", "hash", "repeat"))
        )
        .where("versions = 1")
        .select("doc_id", "change", "start", "node")
    )
