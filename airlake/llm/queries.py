"""The operators applied to whole tables of a data folder.

Every function takes the session and a folder of Parquet tables and returns a
DataFrame. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.byte_bpe import Codec, Ranks, encode_documents
from airlake.llm.collocations import collocations
from airlake.llm.language_id import fit_language_model, identify_languages
from airlake.llm.near_duplicates import near_duplicates
from airlake.llm.neighbour_graph import nearest_neighbours
from airlake.llm.packing import pack_documents
from airlake.llm.repeated_passages import repeated_passages
from airlake.llm.resampling import resample
from airlake.llm.secret_scan import fit_secret_network, scan_secrets
from airlake.llm.simhash_groups import fingerprint_groups
from airlake.llm.token_counts import token_counts
from airlake.llm.tokenizer_files import TokenizerFile
from airlake.llm.training_shards import write_training_shards
from airlake.session import run_dir

TOKEN_LIMIT = 1024


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence.

    The run starts with an empty cache of its own, so every distinct text is encoded.
    """
    counts = token_counts(_table(spark, folder, "documents"),
                          TokenizerFile.read(_tokenizer_path("byte_bpe_50k.json")),
                          run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _round_trip_digests(codec: Codec, ids: np.ndarray, offsets: np.ndarray) -> tuple[int, str, str]:
    decimal = " ".join(map(str, ids.tolist())).encode()
    return len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's BPE ids, and the digest of what they decode to."""
    with open(_tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = Ranks.parse(file.read())
    return encode_documents(_table(spark, folder, "documents"), ranks, result=_round_trip_digests,
                            columns="n_tokens long, ids_sha256 string, decoded_sha256 string")


def _held_out():
    """A third of all documents, by their id, that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that learnt from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~_held_out()))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("document.doc_id", "lang_pred", "score").select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known format every document holds, and where all secrets lie."""
    docs = _table(spark, folder, "documents")
    found = scan_secrets(docs, fit_secret_network(docs), keep=["doc_id"])
    known = F.filter("spans", lambda s: s["kind"] != "network")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "document.doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most ``TOKEN_LIMIT`` tokens, with their checksums."""
    pieces = pack_documents(_table(spark, folder, "documents"), capacity=TOKEN_LIMIT,
                            tokenizer=TokenizerFile.read(_tokenizer_path("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat passages of each other."""
    return repeated_passages(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written as shards in training order; a row for each record."""
    return write_training_shards(_table(spark, folder, "documents"),
                                 TokenizerFile.read(_tokenizer_path("byte_bpe_50k.json")),
                                 f"{run_dir(spark, 'training-order')}/shards")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score in a draw of the twentieth part most like the benchmark texts."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates by fingerprints."""
    return fingerprint_groups(_table(spark, folder, "documents"))
