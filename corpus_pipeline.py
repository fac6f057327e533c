"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents so far and the data folder, and returns a
DataFrame. The runner writes each stage's result as Parquet and hands it to the next
stage. All but the last return the columns they got, so stages can be left out.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from airlake.llm.near_duplicates import near_duplicates
from airlake.llm.packing import pack_documents
from airlake.llm.repeated_passages import remove_repeats
from airlake.llm.secret_scan import fit_secret_network, scan_secrets
from airlake.llm.tokenizer_files import TokenizerFile
from airlake.llm.workspace import Workspace

LEAST_LANGUAGE_SCORE = 0.3
SEQUENCE_TOKENS = 1024


def _count_characters(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages; texts that are null or have no letters go.

    Without any label there is no language to hold documents to, and all of them stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        warnings.warn("No document has a language label: all are kept")
        return docs
    found = identify_languages(docs, model)
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates. Documents without an id stay."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that another document keeps."""
    return _count_characters(remove_repeats(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets replaced by a mark."""
    scanned = scan_secrets(docs, fit_secret_network(docs))
    text = F.coalesce("redacted", "document.text")
    rows = scanned.select(*[(text if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
    return _count_characters(rows)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, packed into sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, TokenizerFile.read(path), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", unrepeated_text),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the last one's result."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, folder), f"{number}-{name.replace(' ', '-')}")
    return docs
