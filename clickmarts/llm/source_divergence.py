"""How far the sources of each language differ in the terms they use.

Only terms in enough documents count.  They are found by their first bytes: documents
are counted per short prefix, then per longer ones that begin with a kept prefix, and
at last per whole term.  A prefix below the threshold rules out all terms under it, so
the long tail of rare terms is never brought together term by term.

Each source then gives each kept term a smoothed share of its occurrences, and two
sources, or a source and its whole language, are compared share by share.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmarts.llm.text_hash import text_blocks
from clickmarts.session import materialize

#: Bytes of the prefixes that are counted before whole terms.
PREFIXES = (4, 8)
#: Distinct terms that a task gathers before it passes their counts on.
GATHERED = 1 << 19
#: Rows of term counts that one task compares, about, and cells of its tables.
BLOCK_ROWS, BLOCK_CELLS = 1 << 18, 1 << 22
#: Shares are whole numbers of this part.
WHOLE = 1_000_000_000

_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: A row with size 0 is a whole term of a source, others are prefixes of that many bytes.
_COUNTS = pa.schema([("size", pa.int32()), ("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("docs", pa.int64()), ("n", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of every term, and documents of every prefix, as far as a task sees them."""
    counts: defaultdict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (size, lang, source), (docs, times) in counts.items():
            columns = [size] * len(docs), [lang] * len(docs), [source] * len(docs), list(docs), list(docs.values()), [times[term] for term in docs]
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _COUNTS)], schema=_COUNTS)
        counts.clear()

    for batch in text_blocks(batches):
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary())):
            terms = _TERM.findall((text.as_py() or b"").lower())
            distinct = set(terms)
            docs, times = counts[0, lang, source]
            docs.update(distinct)
            times.update(terms)
            for size in PREFIXES:
                counts[size, lang, ""][0].update({term[:size] for term in distinct})
        if sum(len(docs) for docs, _ in counts.values()) > GATHERED:
            yield from flush()
    yield from flush()


def kept_terms(counts: DataFrame, least: int) -> DataFrame:
    """Rows (lang, term, in_lang, sources): terms in ``least`` documents or more, with their count in the language and each source."""
    known, length = None, 0
    for size in (*PREFIXES, 0):
        rows = counts.where(F.col("size") == size)
        if known is not None:
            rows = rows.withColumn("prefix", F.substring("term", 1, length)).join(known, ["lang", "prefix"], "left_semi")
        if size:
            known = rows.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", F.col("term").alias("prefix"))
            length = size
    # Rows stay where their prefix put them for the join.
    per_source = rows.groupBy("lang", "prefix", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    return (per_source.groupBy("lang", "prefix", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= least).select("lang", F.col("term").cast("string").alias("term"), "in_lang", "sources"))


def _share(count: str, size: str) -> Column:
    """1 + floor(WHOLE * (count + 1) / size), exact for counts of up to 18 digits."""
    return 1 + F.expr(f"{WHOLE}BD * CAST({count} + 1 AS DECIMAL(18,0)) DIV NULLIF(CAST({size} AS DECIMAL(20,0)), 0)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def _compare_block(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over the terms of one block."""
    usual = sources.sort_values("at")["usual"].to_numpy()
    total = np.zeros((len(usual), len(usual)), dtype=np.int64)
    _, term = np.unique(terms["term"].to_numpy(), return_inverse=True)
    order = np.argsort(term, kind="stable")
    term, place, share = term[order], terms["place"].to_numpy()[order], terms["p"].to_numpy()[order]
    step = max(1, BLOCK_CELLS // len(usual))
    for first in range(0, int(term.max(initial=-1)) + 1, step):
        low, high = np.searchsorted(term, [first, first + step])
        shares = np.repeat(usual[:, None], term[high - 1] - first + 1, axis=1)
        shares[place[low:high], term[low:high] - first] = share[low:high]
        for own in range(len(usual)):
            apart = shares[own] - shares
            total[own] += (apart * apart // shares).sum(axis=1)
    own, other = np.indices(total.shape)
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else None, "place": own.ravel(), "other": other.ravel(), "value": total.ravel()})


def audit_sources(documents: DataFrame, least: int = 3, first: int = 200) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that compare sources.

    Reads columns text, lang and source; others are ignored, and NULLs count as ''.
    Terms are runs of letters and of characters outside ASCII, A-Z taken as a-z; those
    in ``least`` documents of a language are kept.  A source's share of a term is
    p = 1 + floor(10**9 * (count + 1) / (N + V)) with N its occurrences of the V kept
    terms; a language has shares q likewise.  Shares differ by floor((p - q)**2 / q).

    Part ``pair`` has every other source of the language, and the sum over all kept terms
    against its shares.  Part ``term`` has the ``first`` terms that the source uses more
    than its language does.  Ranks start at 1 with the largest value; ties follow the
    item's bytes.  The result has a row per pair of sources, so it suits up to some
    thousands of sources in a language.  Repeated rows count as documents of their own.
    """
    texts = documents.select("text", *[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")])
    # Texts of a source meet in few tasks, and those of a large source are spread over many.
    near = texts.repartitionByRange("lang", "source", F.xxhash64("text"))
    counts = materialize(near.mapInArrow(_count_terms, "size int, lang string, source string, term binary, docs long, n long"), "term_counts")
    terms = materialize(kept_terms(counts, least), "kept_terms")
    rows = terms.select("lang", "term", "in_lang", F.inline("sources"))

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("in_lang").alias("lang_n"))
    used = rows.groupBy("lang", "source").agg(F.sum("n").alias("source_n"), F.count(F.lit(1)).alias("rows"))
    in_lang = Window.partitionBy("lang")
    sources = (texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
               .select("lang", "source", (F.col("lang_n") + F.col("kept")).alias("lang_size"), (F.col("source_n") + F.col("kept")).alias("size"),
                       (F.row_number().over(in_lang.orderBy("source")) - 1).alias("place"),
                       F.ceil((F.sum("rows").over(in_lang) + 1) / BLOCK_ROWS).alias("blocks"))
               .withColumn("usual", F.coalesce(_share("0", "size"), F.lit(1))))
    sources = materialize(sources, "sources")

    shares = rows.join(sources, ["lang", "source"]).withColumn("p", _share("n", "size")).withColumn("q", _share("in_lang", "lang_size"))
    blocks = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), F.xxhash64("term").alias("term"), "place", "p").groupBy("lang", "block")
    compared = blocks.cogroup(sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("place").alias("at"), "usual")
                              .groupBy("lang", "block")).applyInPandas(_compare_block, "lang string, place int, other int, value long")
    names = sources.select("lang", "place", "source")
    pairs = (compared.groupBy("lang", "place", "other").agg(F.sum("value").alias("value")).where("place <> other").join(names, ["lang", "place"])
             .join(names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item").asc()))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= first))


def compared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, language by language."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
