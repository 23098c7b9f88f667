"""Turn raw documents into token sequences for training a language model.

``run`` takes the ``documents`` table through five stages: texts without a
recognizable language go, one document of each group of near-duplicates stays,
long passages that repeat anywhere are cut out, documents that hold benchmark
items go, and what is left is encoded. Each stage's result is written to the
shared work folder, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.llm.decontamination import contaminated_documents, question_and_answer
from climgrid.llm.language_id import keep_languages, learn_languages
from climgrid.llm.minhash_dedup import minhash_components
from climgrid.llm.piece_codec import encode_and_decode
from climgrid.llm.suffix_dedup import remove_repeated_passages
from climgrid.session import stage
from climgrid.sources.tables import table_path


#: Bytes of a repeated passage that is cut: about 30 words, so that any passage of 50 words is found.
PASSAGE_BYTES = 200


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts with a recognizable language; the model learns from the labelled rows among them."""
    return keep_languages(docs, learn_languages(docs, "text", "lang", "doc_id"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, on shingles of five words."""
    copies = minhash_components(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that stand anywhere else out of the texts; ``n_chars`` follows."""
    text = F.col("kept_text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return remove_repeated_passages(docs, length=PASSAGE_BYTES).select([new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    items = question_and_answer(spark.read.parquet(table_path(sf_dir, "benchmark")))
    found = contaminated_documents(docs, items).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text into pieces, with the hash of what decoding gives back."""
    return encode_and_decode(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
