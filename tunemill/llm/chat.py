"""Convert chat logs to training texts using built-in Spark expressions.

A log written after every turn contains multiple snapshots of each conversation. To deduplicate
them, a rolling hash over the turns identifies every conversation prefix, and an anti-join keeps
only the conversations that are not a prefix of a longer one.

The input schema is `(conv_id, turn, role, text)`; other columns are ignored. Rows with a null
`conv_id` and duplicate rows are dropped. A null role becomes `UNKNOWN_ROLE` and a null text becomes
empty. Turns are ordered by `turn`, nulls first; distinct rows with the same turn number are all
kept and ordered by hash.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    greatest,
    inline,
    length,
    lit,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tunemill.llm.corpus import read_table
from tunemill.operators.joins import skew_join
from tunemill.scratch import materialize

UNKNOWN_ROLE = "unknown"
# Split conversations into segments of roughly this many turns to bound the work per task.
TURNS_PER_SEGMENT = 4096
SEGMENT_KEY = ["conv_id", "stretch"]
PREFIX_KEY = ["n_turns", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style turn format: `opener`, role, `after_role`, text, `closer`, `after_turn`."""

    opener: str = "<|im_start|>"
    after_role: str = "\n"
    closer: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _prepare_turns(log: DataFrame, stretch_turns: int) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    segment = call_function("div", greatest("turn", lit(0)), lit(stretch_turns))
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    return (
        log.where(col("conv_id").isNotNull())
        .select("conv_id", segment, "turn", substring(digest, 1, 16), role, text)
        .toDF(*SEGMENT_KEY, "turn", "digest", "role", "text")
    )


def _count_oversized_segment_turns(digests: DataFrame, stretch_turns: int) -> DataFrame:
    """Return the row `count` and row offset (`ahead`) of each turn number in oversized segments."""
    oversized = (
        digests.groupBy(*SEGMENT_KEY).count().where(col("count") > stretch_turns)
    )
    offset = F.sum("count").over(
        Window.partitionBy(*SEGMENT_KEY).orderBy("turn")
    ) - col("count")
    return materialize(
        skew_join(digests, materialize(oversized), SEGMENT_KEY, "semi")
        .groupBy(*SEGMENT_KEY, "turn")
        .count()
        .select(
            "conv_id", array("turn").alias("number"), "count", offset.alias("ahead")
        )
    )


def _split_oversized_segments(
    turns: DataFrame, turn_counts: DataFrame, stretch_turns: int
) -> DataFrame:
    """Split oversized segments, estimating each turn's rank among ties from its hash."""
    quantile = conv(F.hex(substring("digest", 1, 6)), 16, 10).cast("long") / 2**48
    split_id = floor((col("ahead") + quantile * col("count")) / stretch_turns).alias(
        "cut"
    )
    # Wrap the turn number in an array to make the join null-safe.
    keyed_turns = turns.withColumn("number", array("turn"))
    joined = skew_join(keyed_turns, turn_counts, ["conv_id", "number"], "left")
    return joined.withColumn("stretch", struct("stretch", split_id)).select(
        *turns.columns
    )


def _cumulative_window() -> Window:
    window = Window.partitionBy(*SEGMENT_KEY).orderBy("turn", "digest")
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _with_running_totals(
    turns: DataFrame,
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running totals per conversation, combining in-segment totals with preceding segments."""
    preceding = Window.partitionBy("conv_id").orderBy("stretch")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        coalesce(agg_fn(name).over(preceding), lit(0)).alias(name) for name in exprs
    ]
    segment_offsets = (
        turns.groupBy(*SEGMENT_KEY)
        .agg(*[agg_fn(expr).alias(name) for name, expr in exprs.items()])
        .select(*SEGMENT_KEY, struct(*offsets).alias("carried"))
    )
    totals = {
        name: combine(col("carried")[name], agg_fn(expr).over(_cumulative_window()))
        for name, expr in exprs.items()
    }
    return turns.join(segment_offsets, SEGMENT_KEY).withColumns(totals).drop("carried")


def _compute_prefix_hashes(digests: DataFrame) -> DataFrame:
    """Compute 128-bit prefix hashes including (`through`) and excluding (`before`) each turn."""
    numbered = _with_running_totals(
        digests, {"n_turns": lit(1)}, F.sum, lambda a, b: a + b
    )
    turn_hashes = {
        half: xxhash64(lit(half), "n_turns", "digest") for half in PREFIX_KEY[1:]
    }
    hashed = _with_running_totals(
        numbered, turn_hashes, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    prev_hashes = [
        col(half).bitwiseXOR(expr).alias(half) for half, expr in turn_hashes.items()
    ]
    before = struct((col("n_turns") - 1).alias("n_turns"), *prev_hashes)
    return hashed.select(
        *SEGMENT_KEY, struct(*PREFIX_KEY).alias("through"), before.alias("before")
    )


def _select_maximal_segments(digests: DataFrame) -> DataFrame:
    """Return the segments of deduplicated maximal conversations, numbered by `part`."""
    prefixes = materialize(_compute_prefix_hashes(digests))
    # Reduce both join sides to one row per hash so that common prefixes do not cause skew.
    proper_prefixes = prefixes.select("before.*").distinct()
    maximal = (
        prefixes.groupBy("conv_id")
        .agg(F.max("through").alias("whole"))
        .select("conv_id", "whole.*")
        .groupBy(*PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes, PREFIX_KEY, "anti")
    )
    part = row_number().over(Window.partitionBy("conv_id").orderBy("stretch")) - 1
    segments = prefixes.select(*SEGMENT_KEY).distinct().join(maximal, "conv_id")
    return segments.select(*SEGMENT_KEY, part.alias("part"), "n_copies")


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """Insert a space into any template markers in `text` to prevent turn injection."""
    for marker in (template.opener, template.closer):
        if len(marker) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    stretch_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render conversations whose roles and texts are not a prefix of a longer conversation.

    Identical conversations are deduplicated to the smallest `conv_id` and counted in `n_copies`.
    Returns `(conv_id, part, n_copies, n_turns, text, trained_spans)`. Each conversation is one row
    (part 0) unless it has more than `stretch_turns` turns or a turn number reaches that value, in
    which case its parts concatenate to the full conversation. `trained_spans` holds zero-based
    `(start, end)` code point offsets of the trained role's messages, including the closing marker.
    Turns are never split or truncated. An empty log returns no rows.
    """
    if stretch_turns < 1:
        raise ValueError("stretch_turns must be positive")
    turns = _prepare_turns(log, stretch_turns)
    digests = materialize(turns.select(*SEGMENT_KEY, "turn", "digest").distinct())
    turn_counts = _count_oversized_segment_turns(digests, stretch_turns)
    if not turn_counts.isEmpty():
        turns, digests = (
            _split_oversized_segments(df, turn_counts, stretch_turns)
            for df in (turns, digests)
        )
    role, text = (_escape_markers(col(name), template) for name in ("role", "text"))
    header = concat(lit(template.opener), role, lit(template.after_role))
    body = concat(text, lit(template.closer))
    rendered_turns = turns.select(
        *SEGMENT_KEY,
        "turn",
        "digest",
        concat(header, body, lit(template.after_turn)).alias("piece"),
        when(col("role") == template.trained_role, length(body)).alias("trained_chars"),
    )
    segments = rendered_turns.groupBy(*SEGMENT_KEY).agg(
        collect_set(struct(*rendered_turns.columns[len(SEGMENT_KEY) :])).alias("pieces")
    )
    end = F.sum(length("piece")).over(_cumulative_window()) - len(template.after_turn)
    span = struct((col("end") - col("trained_chars")).alias("start"), "end")
    return (
        segments.join(_select_maximal_segments(digests), SEGMENT_KEY)
        .select(*SEGMENT_KEY, "part", "n_copies", inline("pieces"))
        .withColumn("end", end)
        .withColumn("span", when(col("trained_chars").isNotNull(), span))
        .groupBy(*SEGMENT_KEY, "part", "n_copies")
        .agg(
            count("*").alias("n_turns"),
            F.expr("listagg(piece) WITHIN GROUP (ORDER BY `end`)").alias("text"),
            sort_array(collect_list("span")).alias("trained_spans"),
        )
        .drop("stretch")
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each maximal conversation in ChatML, with the spans of the assistant's messages."""
    return format_chats(read_table(spark, data_dir, "conversations"))
