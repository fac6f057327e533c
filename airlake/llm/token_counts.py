"""Token counts of documents, with a cache of counts by content digest.

Counting means encoding, which is the expensive part. Counts are therefore kept in
a table under the SHA-256 digest of the content and the version of the tokenizer
file. A run encodes every distinct content that the table lacks, once, and appends
its count; then all documents take their counts from the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.tokenizer_files import TokenizerFile, encoder

CACHE_SCHEMA = "digest binary, n_bytes long, n_tokens long"


def _content(text_col: str):
    """What is counted: the text as it is; a null text counts as empty."""
    return F.coalesce(F.col(text_col), F.lit(""))


def _digest(text):
    return F.unhex(F.sha2(text, 256))


def token_counts(docs: DataFrame, tokenizer: TokenizerFile, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every document: ``id_col, n_bytes, n_tokens``, a row for each row.

    ``cache_path`` is a folder that later runs may share; it is made if absent.
    Null texts count as empty (0 bytes). Null and repeated ids are kept as they are,
    other columns take no part. An empty table gives an empty result. Two runs that
    append the same content at the same time do no harm: repeated cache rows agree.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    folder = f"{cache_path}/tokenizer={tokenizer.version}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(folder)

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            texts = batch.column("content")
            tokens = np.fromiter((len(encode.ids(t.as_py())) for t in texts), np.int64, len(texts))
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.record_batch([batch.column("digest"), sizes, pa.array(tokens)],
                                  ["digest", "n_bytes", "n_tokens"])

    content = docs.select(_content(text_col).alias("content"))
    distinct = content.select(_digest(F.col("content")).alias("digest"), "content").dropDuplicates(["digest"])
    missing = distinct.join(stored().select("digest"), "digest", "left_anti")
    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(folder)

    keyed = docs.select(F.col(id_col), _digest(_content(text_col)).alias("__digest"))
    counts = stored().groupBy(F.col("digest").alias("__digest")).agg(
        F.max("n_bytes").alias("n_bytes"), F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "__digest").select(id_col, "n_bytes", "n_tokens")
