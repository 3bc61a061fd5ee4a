"""Corpus table schemas and DataFrame helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from tunemill.operators.ranking import keep_first

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it repeatedly or inside an array lambda."""
    return transform(array(value), body)[0]


def prepare_text_column(docs: DataFrame) -> Column:
    """Prepare `text` for Python UDFs: fill nulls with an empty string and replace invalid UTF-8.

    Also limits Arrow batches to `ARROW_BATCH_BYTES` unless the session already sets a limit.
    Spark's default suits short rows; with documents it causes memory pressure on small executors.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return make_valid_utf8(coalesce(col("text"), lit("")))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content` value per key.

    Only the keys are shuffled unless duplicates exist.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    packed = df.select(key, struct("*").alias("row"))
    order = [col("row")[content].desc(), col("row").cast("string")]
    return keep_first(packed, [key], order).select("row.*")
