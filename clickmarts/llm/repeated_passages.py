"""Removing passages that repeat across documents: seeds, extended both ways.

A passage repeats if it has at least ``least`` words.  Of the short runs of words
inside every such stretch, the one of lowest hash is its seed, so equal stretches
have equal seeds, and neighbouring stretches mostly share theirs.  Documents are
joined on seeds first; most seeds occur in one document only and end there.  Where a
seed is shared, the stretches that reach from it to both sides are compared, and
those that overlap make up the longest repeated passages.

Rows with one seed or stretch can come from a large part of all documents.  A block
of documents therefore lets only the lowest document of each key take part in the
comparison; what the others need to know is already certain within the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmarts.llm.text_hash import run_hashes, scramble, text_blocks, word_hashes

#: Words of a seed: shorter ones are shared by chance, longer ones are more in number.
SEED_WORDS = 5

_LAST = (1 << 63) - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KEYS = pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("first", pa.bool_()), ("followed", pa.bool_())])
_CLEAN = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()),
                    ("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def long_run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, put together from runs of 1, 2, 4 and so on."""
    found, done, part, size = None, 0, words, 1
    while True:
        if width & size:
            rest = part[done:]
            found = rest if found is None else scramble(found[:len(rest)] * _FACTOR + rest)
            done += size
        if done == width:
            return found
        part, size = scramble(part[:-size] * _FACTOR + part[size:]), 2 * size


class _Block:
    """The words of some texts, and every stretch of ``least`` words inside one of them."""

    def __init__(self, batch: pa.RecordBatch, least: int):
        self.words = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
        self.sizes = np.array([len(words) for words in self.words], dtype=np.int64)
        self.hashes = word_hashes(b" ".join(b" ".join(words) for words in self.words if words))
        row = np.repeat(np.arange(len(self.words)), self.sizes)
        self.starts = np.flatnonzero(row[:max(len(row) - least + 1, 0)] == row[least - 1:])
        self.rows, self.least = row[self.starts], least

    def seeds(self) -> np.ndarray:
        """The seed of every stretch."""
        width = min(SEED_WORDS, self.least)
        runs = run_hashes(self.hashes, width)
        count = max(len(self.hashes) - self.least + 1, 0)
        lowest = runs[:count].copy()
        for k in range(1, self.least - width + 1):
            np.minimum(lowest, runs[k:k + count], out=lowest)
        return lowest[self.starts]

    def stretches(self) -> np.ndarray:
        """The hash of every stretch."""
        return long_run_hashes(self.hashes, self.least)[self.starts]


def _key_rows(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Distinct (doc, key) with marks: the lowest doc of its key here, and one that others follow."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    other_key = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    new = other_key | np.append(True, docs[1:] != docs[:-1])[:len(keys)]
    keys, docs, first = keys[new], docs[new], other_key[new]
    followed = first & ~np.append(first[1:], True)[:len(first)]
    order = np.argsort(docs, kind="stable")  # rows that share their doc compress well together
    return pa.RecordBatch.from_arrays([pa.array(column[order]) for column in (docs, keys.view(np.int64), first, followed)], schema=_KEYS)


def _seed_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            block = _Block(batch, least)
            yield _key_rows(block.seeds(), batch.column("doc").to_numpy()[block.rows])
    return run


def _stretch_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            block = _Block(batch, least)
            # A shared seed is listed with every document that has it.
            shared = np.isin(block.seeds().view(np.int64), batch.column("keys").flatten().to_numpy())
            yield _key_rows(block.stretches()[shared], batch.column("doc").to_numpy()[block.rows[shared]])
    return run


def _clean_rows(doc_ids: pa.Array, words: list[list[bytes]], removed: list[int], kept: Iterable[Iterable[bytes]], repeats: list) -> pa.RecordBatch:
    columns = [doc_ids, [len(one) for one in words], removed, [b" ".join(one).decode("utf-8", "replace") for one in kept], repeats]
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _CLEAN)], schema=_CLEAN)


def _cut_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            whole = batch.filter(batch.column("keys").is_null())
            words = [(text or b"").split() for text in whole.column("text").cast(pa.binary()).to_pylist()]
            yield _clean_rows(whole.column("doc_id"), words, [0] * len(words), words, [[]] * len(words))
            batch = batch.filter(batch.column("keys").is_valid())
            block, listed = _Block(batch, least), batch.column("keys")
            owners = np.repeat(np.arange(len(batch), dtype=np.uint64), listed.value_lengths().fill_null(0).to_numpy())
            repeated = scramble(owners) ^ listed.flatten().to_numpy().view(np.uint64)
            starts = block.starts[np.isin(scramble(block.rows.astype(np.uint64)) ^ block.stretches(), repeated)]
            steps = np.zeros(len(block.hashes) + 1, dtype=np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + least, -1)
            kept = np.cumsum(steps)[:-1] == 0
            removed, texts, repeats, low = [], [], [], 0
            for words, size in zip(block.words, block.sizes.tolist()):
                stay = kept[low:low + size]
                low += size
                removed.append(size - int(stay.sum()))
                texts.append(compress(words, stay.tolist()))
                edges = np.flatnonzero(np.diff(stay, prepend=True, append=True)).tolist()
                repeats.append([{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])])
            yield _clean_rows(batch.column("doc_id"), block.words, removed, texts, repeats)
    return run


def cut_repeats(documents: DataFrame, least: int = 13) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, text, repeats), one per row of ``documents``.

    Reads columns doc_id and text; others are ignored.  Every stretch of ``least``
    words that also stands in a document of smaller doc_id goes; what stays is joined
    by single spaces.  repeats lists the removed passages as word numbers, end
    exclusive.  A NULL or empty text has no words.  A NULL doc_id counts as larger than
    any other.  Rows of equal doc_id do not remove words from each other.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = "doc long, key long, first boolean, followed boolean"
    # Rows that are not the lowest of their block are dealt out evenly: their answer is known.
    group = F.when(F.col("first"), F.col("key")).otherwise(F.xxhash64("key", "doc"))

    def per_document(rows: DataFrame) -> DataFrame:
        return texts.join(rows.groupBy("doc").agg(F.collect_set("key").alias("keys")), "doc", "left")

    seeds = texts.mapInArrow(_seed_rows(least), keys).withColumn("group", group)
    near = Window.partitionBy("group").orderBy("doc")
    shared = (seeds.withColumn("others", F.lag("doc").over(near).isNotNull() | F.lead("doc").over(near).isNotNull())
              .where("others OR followed OR NOT first"))
    stretches = per_document(shared).where("keys IS NOT NULL").mapInArrow(_stretch_rows(least), keys).withColumn("group", group)
    repeated = stretches.withColumn("lowest", F.min("doc").over(Window.partitionBy("group"))).where("lowest < doc OR NOT first")
    return per_document(repeated).mapInArrow(
        _cut_rows(least), "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start:bigint,end:bigint>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 13 words seen in an earlier one are gone."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), least=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "repeats")
