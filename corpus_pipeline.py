"""From raw documents to a mixed, encoded training corpus.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read
back as the next stage's documents. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, exact_duplicates, mixing, near_duplicates, toxicity
from touchline.llm.tables import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below 0.5."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out())
    model = toxicity.fit(read_table(spark, folder, "documents"), labels)
    return toxicity.score(docs, model).where(F.col("toxicity") < 0.5).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, ignoring the case of A-Z."""
    return exact_duplicates.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order in which the sources keep to their target weights."""
    return mixing.in_order(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids, and the text that these decode to in `decoded`.

    Files are read back in any order, so the places in the mix are worked out anew from the documents and stay as
    columns: (mix_place, mix_offset) gives the order to train in, and the rows are written in it.
    """
    order = ["mix_place", "mix_offset"]
    placed = mixing.mixed(docs).drop("mix_phase").repartitionByRange(*order).sortWithinPartitions(*order)
    coded = bpe.encode(placed, bpe.vocabulary_path(), decoded=True)
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
