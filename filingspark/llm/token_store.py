"""Token ids of documents in ORC files, in ascending document order.

ORC stores the ids with its integer run-length encoding, keeps minimum and maximum per stripe and
row group, and a Bloom filter on the document ids.  A reader that asks for some documents skips
the stripes and row groups that can't hold them; one that wants everything reads the stripes in
parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.llm.pieces import text_buffer, text_slices
from filingspark.llm.tokens import ended, library_codes, shipped

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) and write one ORC file per range of doc_id.

    ``tokenizer`` is a file of the ``tokenizers`` library; ``end_id`` closes every document.  A
    null text counts as empty, other columns are ignored, and rows that share a doc_id all stay.
    Each row also says how many ids stand before it in its file, so a reader finds its place in
    the whole corpus without sorting again.
    """
    definition = shipped(documents.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, before = library_codes(definition.value), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text"):
            ids, at = ended(*codes(*text_buffer(batch.column(1))), end_id)
            yield pa.record_batch({
                "doc_id": batch.column(0), "part": pa.array(np.full(batch.num_rows, part, np.int32)),
                "before": pa.array(before + at[:-1]), "n_tokens": pa.array(np.diff(at)),
                "ids": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.view(np.int32)))})
            before += len(ids)

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part int, before long, n_tokens long, ids array<int>")
     .write.mode("overwrite")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY).option("orc.stripe.size", STRIPE_BYTES)
     .option("compression", "zstd").orc(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before this one.

    Only the narrow columns are read to add up the files, which gives one row for each file and so
    may be broadcast; filters on doc_id reach the ORC scan.
    """
    rows = spark.read.schema("doc_id long, part int, before long, n_tokens long, ids array<int>").orc(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    return rows.join(F.broadcast(files), "part").select("doc_id", (F.col("_earlier") + F.col("before")).alias("start"), "n_tokens", "ids")
