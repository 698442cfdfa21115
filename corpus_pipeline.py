"""Pipeline that converts raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.llm import corpus
from stageloom.llm.bpe import encode_texts
from stageloom.llm.frames import unique_column_name, materialize_if_absent, unicode_text
from stageloom.llm.mixing import mix_sources
from stageloom.llm.repeated_spans import remove_repeated_spans
from stageloom.llm.simhash import NearDuplicates
from stageloom.llm.toxicity import drop_toxic
from stageloom.session import new_folder_path, start_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated words."""
    return drop_toxic(docs, corpus.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    duplicates = NearDuplicates(
        docs, corpus.SIMHASH_SHINGLE_WORDS, corpus.SIMHASH_MAX_DISTANCE
    )
    return duplicates.deduplicated()


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long spans that occur more than once, and drop documents with no other content."""
    deduplicated_df = remove_repeated_spans(
        docs, corpus.MIN_REPEATED_BYTES, min_words=corpus.MIN_REPEATED_WORDS
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mixture. Documents from upsampled sources appear once per epoch."""
    domain_col, epoch_col, order_col = (
        unique_column_name(docs, name) for name in ("domain", "epoch", "order_key")
    )
    mixture = replace(corpus.MIXTURE, levels=(domain_col, *corpus.MIXTURE.levels[1:]))
    with_domain_df = docs.withColumn(
        domain_col, corpus.source_to_domain(F.col("source"))
    )
    mixed_df = mix_sources(
        with_domain_df, mixture, epoch_column=epoch_col, order_column=order_col
    )
    return mixed_df.select(*map(column, docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether the round trip is lossless."""
    encoded_df = encode_texts(docs, corpus.load_byte_vocabulary(), decode=True)
    is_lossless = F.col("decoded") == unicode_text("text").cast("binary")
    return encoded_df.withColumn("is_lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("source_mixing", mix_to_target_weights),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to ``output/STAGE``.

    Stages with existing output are skipped, so an interrupted run resumes when given the same
    ``output``. Use a new path if the input tables or settings change. ``output`` defaults to a new
    directory under the shared directory.
    """
    output = output or new_folder_path(spark, "corpus")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_if_absent(
            spark, output, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the document and token counts as JSON."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="shared folder for the result of each stage")
    args = parser.parse_args(argv)
    encoded_df = run(start_session("corpus-pipeline"), args.tables, args.output)
    n_documents, n_tokens = encoded_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(json.dumps({"documents": n_documents, "tokens": n_tokens or 0}))


if __name__ == "__main__":
    main()
