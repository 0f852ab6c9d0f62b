"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the columns of
`docs`, regardless of their names. Null texts are treated as empty and remain null, long texts are
not truncated, and empty input produces empty output. Duplicate rows are retained until the third
stage, which deduplicates them.

Run it as `python corpus_pipeline.py TABLES OUTPUT`, or with `spark-submit` on a cluster.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.documents import save, unwrap_rows
from termloom.llm.line_dedup import remove_boilerplate
from termloom.llm.packing import pack_pieces
from termloom.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_model,
    read_documents,
    build_training_pieces,
)
from termloom.llm.simhash import drop_near_duplicates
from termloom.llm.suffix_dedup import remove_repeated_strings
from termloom.runtime import new_scratch_path, scratch_scope
from termloom.storage import Folder

# Lower bound on the size of fifty words of prose.
PASSAGE_BYTES = 250

_INPUT_LISTING = "inputs.json"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep all if there are no training labels."""
    model = train_quality_model(docs, sf_dir)
    if not model.embeddings.any():
        return docs
    return unwrap_rows(
        model.score(_wrap_rows(docs)).where("predicted = 1"), {"text": F.col("text")}
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur throughout a source. Documents that become empty are retained."""
    return _unwrap_with_updated_text(remove_boilerplate(_wrap_rows(docs, "source")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages. Documents that become empty are retained."""
    return _unwrap_with_updated_text(
        remove_repeated_strings(_wrap_rows(docs), PASSAGE_BYTES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a training sequence."""
    return pack_pieces(
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the documents, writing each result as Parquet under the stage's name.

    `out_dir` defaults to a new shared scratch directory. An interrupted run resumes after its last
    completed stage when given the same `out_dir`. Raises `ValueError` if the input files have
    changed since then, because the completed stages would be missing the new rows.
    """
    output_folder = Folder(spark, out_dir or new_scratch_path(spark, "pipeline"))
    docs = read_documents(spark, sf_dir)
    _validate_input_manifest(output_folder, Folder(spark, sf_dir))
    for name, stage in STAGES:
        if not output_folder.exists(name):
            with scratch_scope(spark), output_folder.staging() as staging_folder:
                save(stage(spark, docs, sf_dir), staging_folder, name)
                output_folder.move_in(staging_folder / name, name)
        docs = spark.read.parquet(output_folder / name)
    return docs


def _validate_input_manifest(output_folder: Folder, input_folder: Folder) -> None:
    files = input_folder.files("documents.parquet") | input_folder.files(
        "labels.parquet"
    )
    manifest = json.dumps(files, sort_keys=True)
    if not output_folder.names():
        output_folder.write_text(_INPUT_LISTING, manifest)
    elif (
        not output_folder.exists(_INPUT_LISTING)
        or output_folder.read_text(_INPUT_LISTING) != manifest
    ):
        raise ValueError(
            f"{output_folder.uri} was not made from these input files: use a new folder"
        )


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, nesting the original row in a struct to avoid name clashes."""
    row_struct = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", *extra_columns, row_struct.alias("row"))


def _unwrap_with_updated_text(rows: DataFrame) -> DataFrame:
    """Restore the wrapped rows with their new `text`, recomputing `n_chars` if it is present."""
    row_schema = rows.schema["row"].dataType
    updates = {"text": F.col("text")}
    if "n_chars" in row_schema.names:
        updates["n_chars"] = F.length("text").cast(row_schema["n_chars"].dataType)
    return unwrap_rows(rows, updates)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, arguments.tables, arguments.output)


if __name__ == "__main__":
    main()
