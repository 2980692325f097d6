"""From raw documents to token ids: five filtering and encoding stages.

Each stage gets all documents that the stage before it kept, as Parquet, and its decisions
take effect: a dropped document is in no later stage.

    from corpus_pipeline import run
    tokens = run(spark, "/path/to/tables")

The folder holds the tables ``documents``, ``labels`` and ``benchmark``. Stage results lie in a new
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, exact_dedup, near_dedup, pair_bpe, toxicity
from tallyspark.llm.text_batches import tokenizer_path
from tallyspark.session import fresh_folder
from tallyspark.sources.tables import read_table

# Documents from this similarity on are near-duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.learn(docs, read_table(spark, tables, "labels", ["doc_id", "toxic"]))
    return docs.where(toxicity.toxicity_score(spark, model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return near_dedup.without_near_copies(docs, NEAR_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, tables, "benchmark", ["item_id", "text"]))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to: doc_id, n_tokens, ids, decoded."""
    coded = pair_bpe.encode_and_decode(spark, "text", tokenizer_path("byte_bpe_50k.json"))
    coded = docs.select("doc_id", coded.alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = fresh_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
