"""Remove boilerplate lines, such as footers and bylines, whose template occurs in many documents.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). Tokens that
contain a digit are masked first. The token count and the leading tokens then determine the leaf.
Within a leaf, a line's template keeps the tokens it shares with the most similar lines and replaces
the rest with wildcards. Templates depend on corpus-wide counts rather than input order, so every
step is a join or an aggregation and no leaf has to be collected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    element_at,
    get,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tunemill.llm.corpus import let, deduplicate_by_id, read_table
from tunemill.operators.joins import skew_join, prefilter_by_keys
from tunemill.scratch import materialize

WILDCARD = "<*>"
ASCII_SPACES = "\t\x0b\x0c\r"
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


@dataclass(frozen=True)
class TemplateRule:
    """Template detection settings. A template is frequent if at least `min_documents` contain it.

    The first `depth` tokens determine the leaf. Tokens without digits are replaced by wildcards
    only if at least `constant_percent` of the line's tokens remain constant.
    """

    min_documents: int = 5
    depth: int = 2
    constant_percent: int = 75

    def __post_init__(self):
        if (
            self.min_documents < 2
            or self.depth < 0
            or not 0 < self.constant_percent <= 100
        ):
            raise ValueError(f"out of range: {self}")


def _mask_digit_tokens(text: Column) -> Column:
    return regexp_replace(text, TOKEN_WITH_DIGIT, WILDCARD)


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return `(doc_id, line_no, line, leaf)` for each non-blank line, with whitespace normalised."""
    text = col("text")
    for space in ASCII_SPACES:
        text = replace(text, lit(space), lit(" "))
    raw = col("raw")
    normalised = trim(
        when(raw.contains("  "), regexp_replace(raw, " +", " ")).otherwise(raw)
    )
    lines = docs.select(
        "doc_id", posexplode_outer(split(text, "\n")).alias("line_no", "raw")
    )
    lines = lines.where(trim(raw) != "").select(
        "doc_id", "line_no", normalised.alias("line")
    )
    num_spaces = octet_length("line") - octet_length(replace("line", lit(" "), lit("")))
    prefix = _mask_digit_tokens(substring_index("line", " ", depth))
    return lines.withColumn("leaf", xxhash64(num_spaces, prefix))


def _find_candidate_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return masked lines from leaves with at least `min_documents` lines, plus a few false positives."""
    lines = _parse_lines(docs, rule.depth)
    frequent_leaves = (
        lines.groupBy("leaf").count().where(col("count") >= rule.min_documents)
    )
    # A numeric table row would be all wildcards, so leave it unmasked to match only exact duplicates.
    line = when(col("masked").rlike(r"\p{L}"), col("masked")).otherwise(col("line"))
    return materialize(
        prefilter_by_keys(lines, materialize(frequent_leaves), ["leaf"])
        .withColumn("masked", _mask_digit_tokens(col("line")))
        .select("doc_id", "line_no", "leaf", line.alias("line"))
        .withColumn("line_key", _hash_key("line"))
    )


def _hash_key(col_name: str) -> Column:
    return unhex(md5(col_name))


def _extract_templates(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return `(line_key, template)` for each distinct line with enough frequent tokens."""
    line_counts = materialize(lines.groupBy("line_key", "leaf", "line").count())
    tokens = (
        line_counts.withColumn("tokens", split("line", " "))
        .select("line_key", "leaf", "count", size("tokens").alias("n_tokens"), "tokens")
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .withColumn("field", xxhash64("leaf", "place", "token"))
        .drop("leaf", "tokens")
    )
    field_support = tokens.groupBy("field").agg(F.sum("count").alias("support"))
    frequent = materialize(field_support.where(col("support") >= rule.min_documents))
    frequent_tokens = skew_join(
        prefilter_by_keys(tokens, frequent, ["field"]), frequent, ["field"], costly=True
    )

    # Keep the required number of highest-support tokens as constants, plus any other token with
    # more than half the lowest support among them.
    min_constants = ceil(
        col("n_tokens").cast("long") * rule.constant_percent / 100
    ).cast("int")
    support_cutoff = get(sort_array("fields.support", asc=False), min_constants - 1)
    constants = let(
        support_cutoff,
        lambda cutoff: F.filter("fields", lambda f: 2 * f["support"] > cutoff),
    )
    return (
        frequent_tokens.groupBy("line_key", "n_tokens")
        .agg(collect_list(struct("place", "token", "support")).alias("fields"))
        .where(size("fields") >= min_constants)
        .withColumn("constants", sort_array(constants))
        .select(
            "line_key",
            _render_template(col("constants"), col("n_tokens")).alias("template"),
        )
    )


def _render_template(constants: Column, n_tokens: Column) -> Column:
    """Build the template string from the constant tokens, with wildcards in all other positions."""

    def prepend_wildcards(field: Column, index: Column) -> Column:
        gap = field["place"] - coalesce(get(constants, index - 1)["place"], lit(-1)) - 1
        return concat(repeat(lit(f"{WILDCARD} "), gap), field["token"])

    suffix = repeat(
        lit(f" {WILDCARD}"), n_tokens - element_at(constants, -1)["place"] - 1
    )
    return concat(array_join(transform(constants, prepend_wildcards), " "), suffix)


def template_lines(docs: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return lines with a frequent template as `(doc_id, line_no, template, n_documents, first_doc_id)`.

    Lines are split on line feeds, numbered from 0 and tokenised on ASCII whitespace. Blank lines
    have no template, and repeats within a document count once. Ids are handled as in
    `deduplicate_by_id`, and columns other than `doc_id` and `text` are ignored.
    """
    lines = _find_candidate_lines(
        deduplicate_by_id(docs.select("doc_id", "text")), rule
    )
    templates = materialize(
        _extract_templates(lines, rule).withColumn("key", _hash_key("template"))
    )
    positions = lines.select("doc_id", "line_no", "line_key")
    occurrences = materialize(
        skew_join(positions, templates.select("line_key", "key"), ["line_key"])
    )
    frequent_templates = (
        occurrences.groupBy("key")
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(col("n_documents") >= rule.min_documents)
        .join(templates.select("key", "template").distinct(), "key")
    )
    matched = skew_join(occurrences, materialize(frequent_templates), ["key"])
    return matched.select(
        "doc_id", "line_no", "template", "n_documents", "first_doc_id"
    )


def drop_template_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule(), keep_first: bool = False
) -> DataFrame:
    """Remove the `template_lines` from `text` and add their count as `lines_dropped`.

    With `keep_first`, each template is kept in the document with the smallest id, so no content is
    lost from the corpus entirely. Other lines are unchanged, null text stays null, and a text may
    become empty. An existing `lines_dropped` column is overwritten; other columns are preserved.
    Lines are compared without truncation. Rows with a null id are dropped, duplicate ids keep the
    maximum text, and empty input gives empty output.
    """
    lines_to_drop = template_lines(docs, rule)
    if keep_first:
        lines_to_drop = lines_to_drop.where("doc_id != first_doc_id")
    line_numbers = lines_to_drop.groupBy("doc_id").agg(
        sort_array(collect_list("line_no"))
    )
    joined = deduplicate_by_id(docs.drop("lines_dropped")).join(
        line_numbers.toDF("doc_id", "lines_dropped"), "doc_id", "left"
    )
    drop_indices = col("lines_dropped")

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda index: lines[index]), "\n")

    text = when(drop_indices.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    num_dropped = coalesce(array_size(drop_indices), lit(0))
    return joined.withColumns({"text": text, "lines_dropped": num_dropped})


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and remove lines whose template occurs in at least five of them."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_dropped")
