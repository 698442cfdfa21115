"""Corpus table readers and preprocessing settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.llm.bpe import Vocabulary
from stageloom.llm.mixing import ANY, Mixture
from stageloom.llm.tokenization import Tokenization
from stageloom.llm.tokens import vocabulary_path
from stageloom.llm.toxicity import ToxicityModel, fit_toxicity
from stageloom.session import configure
from stageloom.sources.storage import Storage, literal_path

SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2
MIN_REPEATED_BYTES = 400
MIN_REPEATED_WORDS = 50
SHARDS = tuple(f"shard-{index:02d}" for index in range(64))

# Curated sources by domain. All other sources are crawled and default to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
    "forums": ("src10", "src11", "src12"),
}

MIXTURE = Mixture(
    weights={
        ("web",): 40,
        ("books",): 20,
        ("news",): 15,
        ("science",): 15,
        ("forums",): 10,
        (ANY, "en"): 3,
    },
    levels=("domain", "lang", "source"),
    corpus_share=0.9,
    max_epochs=2,
    seed=7,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from Parquet."""
    path = f"{data_dir}/{name}.parquet"
    df = configure(spark).read.parquet(literal_path(path))
    if Storage(spark).is_folder(path):
        return df
    # A single file may have only one row group. Repartition so one task doesn't do all the work.
    return df.repartition(spark.sparkContext.defaultParallelism)


def source_to_domain(source: Column) -> Column:
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(source.isin(*sources), name).otherwise(domain)
    return domain


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the 20% evaluation holdout set. Return null for a null id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding held-out labels."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels_df.filter(~is_held_out(F.col("doc_id"))))


def load_byte_vocabulary() -> Vocabulary:
    return Vocabulary.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def word_tokenization() -> Tokenization:
    return Tokenization(vocabulary_path("word_bpe_49k.json"), end_id=1, by_word=True)
