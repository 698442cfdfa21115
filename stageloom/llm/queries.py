"""Queries that run each corpus operator on a full table and return compact per-document results.

Each query takes a SparkSession and the directory containing the corpus's Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.llm import corpus
from stageloom.llm.bpe import encode_texts
from stageloom.llm.frames import text_or_empty
from stageloom.llm.html_text import extract_main_text
from stageloom.llm.mixing import mix_sources
from stageloom.llm.repeated_spans import find_repeated_spans
from stageloom.llm.repetition import evaluate_repetition
from stageloom.llm.sharding import ShardTable, write_shards
from stageloom.llm.simhash import NearDuplicates
from stageloom.llm.token_store import TokenStore, write_token_store
from stageloom.llm.toxicity import score_toxicity
from stageloom.session import new_folder_path


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_table(spark, data_dir, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(docs, corpus.train_toxicity_model(docs, data_dir))
    held_out = corpus.is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture: one row per sampled document and epoch, with its domain."""
    docs = corpus.read_table(spark, data_dir, "documents")
    return mix_sources(
        docs.withColumn("domain", corpus.source_to_domain(F.col("source"))),
        corpus.MIXTURE,
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, look up each document in its index, and return offsets and checksums."""
    store_dir = new_folder_path(spark, "tokens")
    write_token_store(
        _read_texts(spark, data_dir), corpus.word_tokenization(), store_dir
    )
    store = TokenStore.open(store_dir)
    fetched = store.read(store.keys(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    docs = _read_texts(spark, data_dir)
    near_dups = NearDuplicates(
        docs, corpus.SIMHASH_SHINGLE_WORDS, corpus.SIMHASH_MAX_DISTANCE
    )
    return near_dups.groups().withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(corpus.read_table(spark, data_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    encoded = encode_texts(
        _read_texts(spark, data_dir),
        corpus.load_byte_vocabulary(),
        pack=True,
        decode=True,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to their shards and list the contents of each shard."""
    docs = corpus.read_table(spark, data_dir, "documents")
    written = write_shards(
        docs, ShardTable(corpus.SHARDS), new_folder_path(spark, "shards")
    )
    text = text_or_empty("text")
    size = F.octet_length(text).cast("bigint").alias("n_bytes")
    return written.select(
        "doc_id", "slot", "shard", size, F.sha2(text, 256).alias("text_sha256")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, failed rules, and whether it passes the filter."""
    results = evaluate_repetition(_read_texts(spark, data_dir)).drop("text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return results.select(
        *first_columns, *(name for name in results.columns if name not in first_columns)
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte count, span count, and a digest of the remaining bytes.

    These use byte-level matching. Repeated passages found by word-level matching, which may be
    shorter, are counted separately.
    """
    with_spans = find_repeated_spans(
        _read_texts(spark, data_dir),
        corpus.MIN_REPEATED_BYTES,
        min_words=corpus.MIN_REPEATED_WORDS,
    )
    return with_spans.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_passage_bytes",
        F.size("passages").cast("bigint").alias("n_passages"),
    )
