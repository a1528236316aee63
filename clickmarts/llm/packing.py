"""Packing tokenized documents into sequences of a fixed length, best fit first.

The packing is planned on the number of pieces of each length, of which there
are at most as many as a sequence has tokens, and not on the pieces.  The plan
is a list of runs: so many pieces of a length go to consecutive sequences at one
offset.  Pieces are then ranked within their length, and each takes the slot of
its rank.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmarts.session import materialize

#: Ranks that share a key when pieces look up their slots.
RANK_BLOCK = 1 << 12

#: How byte-level vocabularies divide a text before they merge bytes.
_DIVISION = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in the tokens of a byte-level vocabulary file."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_encoder(path: str):
    """The encoder of a byte-level vocabulary file as the ``tokenizers`` library writes it.

    Such a file lists its merges in the order of the ids they give, so the ids alone
    say which bytes to merge first, and the faster ``tiktoken`` can do it.  A Python
    worker keeps the encoder for later tasks.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, added = content["model"]["vocab"], {token["content"]: token["id"] for token in content["added_tokens"]}
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in content["model"]["merges"]]
    if merged != sorted(merged) or content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"]:
        raise ValueError(f"{path} is not a byte-level vocabulary in the order of its merges")
    byte = _shown_bytes()
    ranks = {bytes(map(byte.__getitem__, token)): number for token, number in vocabulary.items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_DIVISION, mergeable_ranks=ranks, special_tokens=added)


def _piece_batches(tokenizer: str, room: int, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(encoder.encode(text.as_py() or "", allowed_special="all"), dtype="<u4").tobytes() + end
                total = len(ids) // 4
                first = (total - 1) % room + 1
                bounds = [0, *range(first, total + 1, room)]
                for piece, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[4 * low:4 * high])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)
    return run


def plan_slots(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit runs (length, first_rank, count, first_sequence, offset).

    ``counts`` has the number of pieces of each length from 1 to ``room``.  Longest
    pieces go first, each into the fullest sequence that still holds it.  Sequences
    that are filled alike are kept as ranges, so work and result depend on the
    number of lengths and not on that of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, count)
    open_rooms: list[int] = []
    runs, sequences = [], 0

    def put(left: int, first: int, count: int) -> None:
        if left:
            if not free[left]:
                insort(open_rooms, left)
            free[left].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                each = room // length
                first, count, left = sequences, -(-waiting // each), room
                sequences += count
            else:
                left = open_rooms[at]
                first, count = free[left].pop()
                if not free[left]:
                    open_rooms.pop(at)
            # One piece to each sequence of the range; what is left of them stays the best fit.
            used = min(count, waiting)
            runs.append((length, rank, used, first, room - left))
            rank, waiting = rank + used, waiting - used
            put(left - length, first, used)
            if used < count:
                put(left, first + used, count - used)
    return runs


def pack_documents(documents: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    Reads columns doc_id and text; others are ignored.  A document is the ids of
    its text (none for NULL) and ``end_id``.  Only documents longer than ``room``
    are cut, into pieces of ``room`` ids of which the first may be shorter.
    Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    pieces = materialize(texts.mapInArrow(
        _piece_batches(tokenizer, room, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")

    # Ranks within a length: numbered within shares of it, after the shares before.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = materialize(shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    ranked = (shared.withColumn("number", number).join(sizes.withColumn("before", before).drop("n"), ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("number")).withColumn("block", F.floor(F.col("rank") / RANK_BLOCK)))

    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_slots(counts, room), "length long, first_rank long, count long, first_sequence long, offset long")
    slots = runs.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("first_rank") / RANK_BLOCK), F.floor((F.col("first_rank") + F.col("count") - 1) / RANK_BLOCK))))
    return (ranked.join(slots, ["length", "block"]).where("rank >= first_rank AND rank < first_rank + count")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the byte-level vocabulary."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
