"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT

The corpus directory contains `documents.parquet` and `labels.parquet`. Each stage takes the
session, the previous stage's output and that directory. All but the last return documents.
Every stage processes texts without truncation, drops extra columns, and returns an empty DataFrame
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tunemill import files
from tunemill.llm.corpus import is_in_fold, read_table
from tunemill.llm.jaccard_join import drop_near_duplicates
from tunemill.llm.language import fit_languages, identify_languages
from tunemill.llm.line_templates import drop_template_lines
from tunemill.llm.packing import pack_documents
from tunemill.llm.quality import SIZE_BUCKET_EXPR, fit_quality, score_quality
from tunemill.scratch import scratch_path, write_table
from tunemill.session import build_session

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, none are dropped.

    A third of the labels is held out for evaluation. Rows are scored independently, including
    those with null or duplicate ids. Null text is treated as empty.
    """
    labels = read_table(spark, sf_dir, "labels").where(~is_in_fold(folds=3, fold=1))
    model = fit_quality(docs, labels, metadata=[SIZE_BUCKET_EXPR])
    return score_quality(docs, model).where("predicted = 1").select(*DOCUMENT)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as null or numeric-only text.

    The model is trained on the `lang` column of 80% of the documents; `lang` is not modified.
    Rows are classified independently, including those with null or duplicate ids.
    """
    model = fit_languages(docs.where(~is_in_fold(folds=5, fold=0)))
    return identify_languages(docs, model).where("accepted").select(*DOCUMENT)


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, and recompute `n_chars`.

    Documents left blank by this are dropped. Rows with null ids are dropped, and the rest are
    deduplicated by id. Null and empty texts pass through unchanged.
    """
    is_changed = col("lines_dropped") > 0
    return (
        drop_template_lines(docs.select(*DOCUMENT), keep_first=True)
        .where(~is_changed | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts never count as duplicates. Rows with null ids are dropped, and the rest
    are deduplicated by id.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, covering every word.

    A text with no words yields a chunk with no bin, and a null source never conflicts with another
    source. Rows with null ids are dropped, and the rest are deduplicated by id.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", strip_recurring_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each output is written as Parquet under the stage's name and read back for the next stage.
    If `output` is not set, results go to the shared scratch directory and last until exit.

    Each stage writes to a staging directory that is renamed only on completion. `resume` skips the
    stages completed by an earlier run on the same corpus; any other existing stage output raises
    `FileExistsError`.
    """
    output_dir = output or scratch_path(spark, "pipeline")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not files.exists(spark, path):
            with files.new_folder(spark, output_dir, "draft") as staging_dir:
                write_table(stage(spark, df, sf_dir), staging_dir)
                files.rename(spark, staging_dir, path)
            resume = False
        elif not resume:
            raise FileExistsError(f"{path} exists")
        df = spark.read.parquet(path)
    return df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder that gets a Parquet table for each stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages finished earlier"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus, args.output, args.resume)


if __name__ == "__main__":
    main()
