"""Token ids in a compact binary format, written and read by Spark.

A table of segments, each some documents in id order.  A segment ranks its
token ids by frequency and stores the ranks in 1 to 4 bytes each: ``data`` has
the bytes, ``control`` two bits per id that tell how many, and ``ranked`` the
ids by rank (unsigned 32-bit, little-endian).  Frequent ids take one byte, and
numpy decodes a whole segment by looking control bytes up in a table.
Segments are rows of Parquet files, so any storage that Spark writes to holds
them and a failed task leaves nothing half written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.llm.word_tokens import groups, memo
from pagemill.session import broadcast_if_small, new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Documents of a file and of a segment, and characters of a segment, unless one document is longer.
FILE_DOCUMENTS = 8_000
SEGMENT_DOCUMENTS = 1_000
SEGMENT_CHARS = 16_000_000

SEGMENT = "part int, segment int, doc_ids array<long>, n_tokens array<int>, ranked binary, control binary, data binary"

# Smaller ids are counted in an array, others by sorting.
COUNTED_IDS = 1 << 20

# Bytes that each of the four ids of a control byte takes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def _raw(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of each word as little-endian bytes."""
    raw, ends = ids.astype("<u4").tobytes(), (4 * ends).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranked``, ``control`` and ``data`` of an array of unsigned 32-bit ids."""
    if len(ids) and ids.max() < COUNTED_IDS:
        counts = np.bincount(ids)
        ranked, code = np.flatnonzero(counts), (np.cumsum(counts > 0) - 1)[ids]
        counts = counts[ranked]
    else:
        ranked, code, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), "<u4")
    place[order] = np.arange(len(order))
    code = place[code]
    extra = (code > 0xFF).astype(np.uint8) + (code > 0xFFFF) + (code > 0xFFFFFF)
    quads = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    quads.reshape(-1)[: len(ids)] = extra
    control = (quads << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = code.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return ranked[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    code = raw[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        long = lengths > k
        code[long] |= raw[starts[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[code]


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of ``docs`` and write it to ``path`` in ascending ``doc_id`` order.

    ``definition`` is the JSON of a byte-level BPE tokenizer; ``end_id`` follows
    each document.  A null text is an empty document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = memo(definition, _raw)
        part, segment, end = TaskContext.get().partitionId(), 0, np.uint32(end_id).tobytes()
        for batch in batches:
            texts, doc_ids = (batch.column(c).to_pylist() for c in ("text", "doc_id"))
            for start, stop in groups(texts, SEGMENT_DOCUMENTS, SEGMENT_CHARS):
                cut = [known.words(t) for t in texts[start:stop]]
                known.learn(cut)
                raw = [b"".join([*map(known.__getitem__, w), end]) for w in cut]
                row = (part, segment, doc_ids[start:stop], [len(r) // 4 for r in raw])
                row += pack(np.frombuffer(b"".join(raw), "<u4"))
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)
                segment += 1

    names = [c.split()[0] for c in SEGMENT.split(", ")]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
    files = max(1, -(-docs.count() // FILE_DOCUMENTS))
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    # Ids are dense already: compressing them again costs more than it saves.
    ordered.mapInArrow(encode, SEGMENT).write.option("compression", "lz4").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path`` with ``start``, the number of ids before each."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    sizes = segments.select(
        F.col("part").alias("of_part"), F.col("segment").alias("of_segment"), F.col("doc_ids")[0].alias("first"),
        F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"),
    )
    # Files follow each other by their first document, segments by number.
    files = sizes.groupBy(F.col("of_part").alias("p")).agg(F.min("first").alias("first"), F.sum("size").alias("all"))
    file_start = files.select("p", (F.sum("all").over(Window.orderBy("first", "p")) - F.col("all")).alias("base"))
    within = F.sum("size").over(Window.partitionBy("of_part").orderBy("of_segment")) - F.col("size")
    starts = sizes.withColumn("within", within).join(file_start, F.col("of_part") == F.col("p")).select(
        "of_part", "of_segment", (F.col("base") + F.col("within")).alias("start")
    )
    same = (F.col("part") == F.col("of_part")) & (F.col("segment") == F.col("of_segment"))
    return segments.join(broadcast_if_small(starts), same).drop("of_part", "of_segment")


def decoded_documents(segments: DataFrame) -> DataFrame:
    """Per document of :func:`read_token_files`: its start, length and the CRC-32 of its ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                raw = memoryview(unpack(row["ranked"], row["control"], row["data"], int(counts.sum())).astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR unless given.
    """
    docs = read_table(spark, folder, "documents")
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        write_token_files(docs, f.read(), path := new_run_dir(spark, "token-files"))
    return decoded_documents(read_token_files(spark, path))
