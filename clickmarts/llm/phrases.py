"""Phrases whose words stand together more often than chance, counted in tiles.

Words get numbers by frequency, so the pairs of frequent words fill the first tiles
of the square of all pairs.  A chunk of text counts a well filled tile by direct
address, one counter per possible pair, and the pairs of all other tiles by sorting.
Frequent pairs are then numbered by frequency in turn, and counted together with the
word after them in the same way.  Only words and pairs that occur often enough get a
number, since no longer phrase can be more frequent than its parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmarts.llm.text_hash import text_blocks
from clickmarts.operators.relational import global_row_number
from clickmarts.session import materialize

#: Words that a chunk of text holds about; each chunk is counted on its own.
CHUNK_WORDS = 1 << 20
#: Word numbers on each side of a tile, and the pairs from which it is counted by direct address.
TILE, FILLED = 1 << 10, 1 << 17

_STOP = b"."
_STOPS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _STOP * 10)
_CHUNKS = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                     ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])
_PAIRS = pa.schema([("chunk", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])
_TRIPLES = pa.schema([("pair", pa.int64()), ("c", pa.int64()), ("n", pa.int64())])


class _Chunk:
    """Words of one language as numbers in order of first use; 0 stands between pieces."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[_STOP]
        self.codes: list[np.ndarray] = []
        self.size = 0

    def add(self, tokens: list[bytes]) -> None:
        self.codes.append(np.array([*map(self.numbers.__getitem__, tokens), 0], dtype=np.int32))
        self.size += len(self.codes[-1])

    def row(self, number: int, lang: str) -> pa.RecordBatch:
        codes = np.concatenate(self.codes)
        words = [word.decode("utf-8", "replace") for word in self.numbers][1:]
        columns = [number], [lang], [words], [np.bincount(codes, minlength=len(words) + 1)[1:]], [codes.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _CHUNKS)], schema=_CHUNKS)


def _slices(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """Parts of a long text that end between pieces."""
    low = 0
    while low < len(text):
        high = text.find(_STOP, low + size)
        high = len(text) if high < 0 else high
        yield text[low:high]
        low = high


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext
    number = TaskContext.get().partitionId() << 32
    open_chunks: defaultdict[str, _Chunk] = defaultdict(_Chunk)
    for batch in text_blocks(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            for part in _slices((text.as_py() or b"").lower().translate(_STOPS)):
                open_chunks[lang].add(part.replace(_STOP, b" . ").split())
                if open_chunks[lang].size >= CHUNK_WORDS:
                    yield open_chunks.pop(lang).row(number, lang)
                    number += 1
    for lang, chunk in open_chunks.items():
        yield chunk.row(number, lang)
        number += 1


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of non-negative numbers, and how often each occurs."""
    if not len(first):
        return first, second, first
    across = int(second.max()) // TILE + 1
    tile = first // TILE * across + second // TILE
    tiles, sizes = np.unique(tile, return_counts=True)
    found, sparse = [], np.ones(len(first), dtype=bool)
    for name in tiles[sizes >= FILLED]:
        inside = tile == name
        counts = np.bincount(first[inside] % TILE * TILE + second[inside] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((name // across * TILE + cells // TILE, name % across * TILE + cells % TILE, counts[cells]))
        sparse &= ~inside
    width = int(second.max()) + 1
    pairs, counts = np.unique(first[sparse] * width + second[sparse], return_counts=True)
    found.append((pairs // width, pairs % width, counts))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _renumber(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """The words of a chunk by their numbers over all text; -1 stands for stops and rare words."""
    found = []
    for codes in chunk.column("codes").to_pylist():
        codes = np.frombuffer(codes, dtype=np.int32)
        numbers = np.full(int(codes.max(initial=0)) + 1, -1, dtype=np.int32)
        numbers[known.column("at").to_numpy()] = known.column("id").to_numpy()
        found.append(numbers[codes].tobytes())
    return pa.table([chunk.column("chunk"), pa.array(found, pa.binary())], ["chunk", "ids"])


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, ids in zip(batch.column("chunk").to_pylist(), batch.column("ids")):
            ids = np.frombuffer(ids.as_py(), dtype=np.int32).astype(np.int64)
            beside = (ids[:-1] >= 0) & (ids[1:] >= 0)
            a, b, n = count_pairs(ids[:-1][beside], ids[1:][beside])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (np.full(len(a), chunk), a, b, n)], schema=_PAIRS)


def _triple_rows(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """Counts of a frequent pair's number and the word after it, where both make a frequent pair too."""
    a, b, pair = (known.column(name).to_numpy() for name in ("a", "b", "pair"))
    if not (len(chunk) and len(known)):
        return _TRIPLES.empty_table()
    ids = np.frombuffer(chunk.column("ids")[0].as_py(), dtype=np.int32).astype(np.int64)
    width = int(ids.max()) + 1
    order = np.argsort(a * width + b)
    frequent, seen = (a * width + b)[order], ids[:-1] * width + ids[1:]
    at = np.minimum(np.searchsorted(frequent, seen), len(frequent) - 1)
    numbers = np.where((frequent[at] == seen) & (ids[:-1] >= 0) & (ids[1:] >= 0), pair[order][at], -1)
    beside = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    return pa.table([pa.array(column) for column in count_pairs(numbers[:-1][beside], ids[2:][beside])], schema=_TRIPLES)


def _number_frequent(rows: DataFrame, keys: list[str], least: int, name: str) -> DataFrame:
    """Distinct ``keys`` that occur ``least`` times or more, numbered from 0 by frequency."""
    totals = rows.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    numbered = global_row_number(totals, [F.col("n").desc(), *[F.col(key).asc() for key in keys]], name)
    return numbered.withColumn(name, F.col(name) - 1)


def _score(whole: str, left: str, right: str) -> Column:
    """floor(1000000 * whole**2 / (left * right)), exact for counts of up to 15 digits."""
    return F.expr(f"1000000BD * CAST({whole} AS DECIMAL(15,0)) * CAST({whole} AS DECIMAL(15,0)) "
                  f"DIV (CAST({left} AS DECIMAL(15,0)) * CAST({right} AS DECIMAL(15,0)))")


def mine_phrases(documents: DataFrame, least: int = 10, part_percent: int = 50) -> DataFrame:
    """Rows (lang, phrase, a, l, r, n, score) of the phrases of two and three words.

    Reads columns lang and text; others are ignored.  A text is cut into pieces at
    ``. , ; : ! ?`` and line ends, and these into words at spaces and tabs; A-Z count as
    a-z.  Languages are counted apart, NULL as ``und``.  a is how often a phrase occurs,
    at least ``least`` times; l and r are the counts of its two parts where it is cut in
    the likeliest place, n is the number of all words, and score is
    floor(1000000 * a * a / (l * r)).  A phrase is left out if a longer one of at least
    ``part_percent`` of its occurrences contains it.  NULL and empty texts have no words;
    repeated rows count as often as they occur.  Up to 2**31 words may be frequent.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = materialize(texts.mapInArrow(_encode, "chunk long, lang string, words array<string>, counts array<long>, codes binary"), "chunks")
    sizes = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    rows = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "one")).select(
        "chunk", "lang", (F.col("at") + 1).alias("at"), F.col("one.words").alias("word"), F.col("one.counts").alias("n"))
    words = _number_frequent(rows, ["lang", "word"], least, "id")
    known = rows.drop("n").join(words.drop("n"), ["lang", "word"]).select(F.col("chunk").alias("place"), "at", "id")
    numbered = materialize(chunks.select("chunk", "codes").groupBy("chunk").cogroup(known.groupBy("place")).applyInArrow(_renumber, "chunk long, ids binary"), "numbered_chunks")

    rows = numbered.mapInArrow(_pair_rows, "chunk long, a long, b long, n long")
    pairs = _number_frequent(rows, ["a", "b"], least, "pair")
    known = rows.drop("n").join(pairs.drop("n"), ["a", "b"]).select(F.col("chunk").alias("place"), "a", "b", "pair")
    triples = (numbered.groupBy("chunk").cogroup(known.groupBy("place")).applyInArrow(_triple_rows, "pair long, c long, n long")
               .groupBy("pair", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    triples = materialize(triples.join(pairs.withColumnRenamed("n", "ab"), "pair")
                          .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc")), ["b", "c"]), "triples")

    def word(name: str) -> DataFrame:
        return words.select(F.col("id").alias(name), F.col("lang").alias(f"lang_{name}"), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}"))

    longest = (triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longest")))
    two = (pairs.join(longest, ["a", "b"], "left").where(F.expr(f"longest IS NULL OR 100 * longest < {part_percent} * n"))
           .join(word("a"), "a").join(word("b"), "b")
           .select(F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"),
                   F.col("n_a").alias("l"), F.col("n_b").alias("r"), _score("n", "n_a", "n_b").alias("score")))
    cuts = [F.struct(_score("n", left, right).alias("score"), F.lit(at).alias("at"), F.col(left).alias("l"), F.col(right).alias("r"))
            for at, (left, right) in enumerate([("n_a", "bc"), ("ab", "n_c")])]
    three = (triples.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c").withColumn("cut", F.least(*cuts))
             .select(F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
                     "cut.l", "cut.r", "cut.score"))
    return two.union(three).join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def first_per_group(rows: DataFrame, group: str, order: list[Column], spread: str, count: int) -> DataFrame:
    """The first ``count`` rows of every ``group``, with their ``rank`` from 1.

    Shares of a group, dealt by column ``spread``, are cut to ``count`` rows each
    before they meet in one task.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(spread), F.lit(shares))
    for within in ([group, share], [group]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("long")).where(F.col("rank") <= count)
    return rows


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of highest score in every language."""
    phrases = mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
    top = first_per_group(phrases, "lang", [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], "phrase", 2000)
    return top.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
