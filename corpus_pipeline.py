"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written to Parquet, so losing an executor only
recomputes part of one stage. Every stage except the last preserves its input schema.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillhouse.folders import Folder
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language import fit_language_model, keep_identified
from tillhouse.llm.packing import DEFAULT_TOKENIZER, pack_documents
from tillhouse.llm.quality import (
    fit_importance_model,
    filter_resampled,
    filter_trusted_documents,
)
from tillhouse.llm.suffix_dedup import deduplicate_passages
from tillhouse.llm.support.inputs import (
    describe_table,
    read_table,
    resolve_tokenizer_path,
)
from tillhouse.scratch import scratch_folder, scratch_scope
from tillhouse.session import build_session

_INPUTS_MARKER = "_inputs"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language labels."""
    return keep_identified(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply importance resampling, targeting the documents marked as high quality in the ``labels`` table."""
    target_df = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return filter_resampled(docs, fit_importance_model(target_df, docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and recompute ``n_chars`` if present."""
    deduped_df = deduplicate_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum and its position in a sequence."""
    return pack_documents(docs, resolve_tokenizer_path(DEFAULT_TOKENIZER)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes to a subfolder named after it, under ``out_dir`` if given or a scratch folder otherwise.
    Stages completed by an earlier run are skipped, so an interrupted job can be resumed.
    Resuming raises ``ValueError`` if the location or size of the input tables has changed.
    """
    output_folder = (
        _claim_output_folder(Folder(spark, out_dir), sf_dir)
        if out_dir
        else scratch_folder(spark)
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_folder / name).exists():
            staging_folder = output_folder / f"_{name}_{len(output_folder.names())}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
            staging_folder.move_to(output_folder / name)
        docs = spark.read.parquet((output_folder / name).path)
    return docs


def _claim_output_folder(output_folder: Folder, sf_dir: str) -> Folder:
    """Record the input tables in the output folder's marker file, or raise if it lists different inputs."""
    current_inputs = "\n".join(
        describe_table(output_folder.spark, sf_dir, name)
        for name in ("documents", "labels")
    )
    recorded_inputs = output_folder.create().read_note(_INPUTS_MARKER)
    if recorded_inputs is None:
        output_folder.write_note(_INPUTS_MARKER, current_inputs)
    elif recorded_inputs != current_inputs:
        raise ValueError(
            f"choose a new output folder; {output_folder.path} holds the stages of other inputs:\n{recorded_inputs}"
        )
    return output_folder


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="where each stage's table goes")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.out_dir)
