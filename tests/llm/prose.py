"""Synthetic test documents built from random words in artificial languages."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "aa": "ka lo mi ru te san pol en".split(),
    "bb": "sch ung ach ber öt zu keit en".split(),
    "cc": "eau que oi ré ment aux il en".split(),
}
# Inputs that commonly break text processing; the last one covers very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34",
    "\x00",
    "😀 日本語 é",
    "lo" * 9000 + " ka mi." * 200_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted lang_pred accepted token_ids decoded tree lines_dropped label count key row "
    "place line leaf tile shard piece stretch digest dimensions total _word _bits _salt"
).split()


def random_words(seed, count: int, language: str = "aa") -> list[str]:
    """Generate random words in the given language, deterministically for each seed."""
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed, count: int = 60, language: str = "aa") -> str:
    """Generate a single line of space-separated random words."""
    return " ".join(random_words(seed, count, language))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMN_NAMES`, with its name as a literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[column] for row in df.select("doc_id", column).orderBy("doc_id").collect()
    ]
