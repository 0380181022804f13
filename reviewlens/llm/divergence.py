"""How the words of a corpus's sources differ, exactly and for all pairs of sources at once.

Each source of a language uses each term with a smoothed share. Two sources are as far
apart as the squared differences of their shares, relative to their sums, add up to. Most
terms are missing in most sources, so the distance is first taken as if no source had any
term. Terms then correct it, one by one for the sources that have them, and once more for
pairs of sources that share them. Those pairs are counted on a frequent-pattern tree. A
term's row is the path of its sources in order, each with its share, and equal beginnings
of rows are one path with a multiplicity. Each node meets each of its ancestors once, for
all terms that run through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import LOWER, blocks, prefix_hashes, ragged_take, span_hashes, spans, utf8
from reviewlens.sources.storage import written
from reviewlens.sources.tables import read_table

#: Documents of its language that a term must occur in to count.
FEWEST_DOCUMENTS = 10
#: Terms reported for each source, at most.
TOP_TERMS = 10
#: Shares are whole numbers of this part, and each term has so many occurrences in advance.
PARTS, SMOOTHING = 10**9, 2

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
_IN_TERM = np.arange(256) >= 0x80
_IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source has each term, and in how many documents."""
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        data = LOWER[data]
        start, end, row = spans(_IN_TERM[data], offsets)
        _, first, term = np.unique(
            span_hashes(prefix_hashes(data), start, end), return_index=True, return_inverse=True
        )
        lang, source = (batch.column(c).dictionary_encode().indices.to_numpy() for c in ("lang", "source"))
        _, member, group = np.unique(lang.astype(np.int64) << 32 | source, return_index=True, return_inverse=True)
        # First within each document, then within each source.
        in_document, times = np.unique(row * len(first) + term, return_counts=True)
        row, term = np.divmod(in_document, max(len(first), 1))
        pair, place, documents = np.unique(
            group[row] * len(first) + term, return_inverse=True, return_counts=True
        )
        times = np.bincount(place, times, len(pair)).astype(np.int64)
        group, term = np.divmod(pair, max(len(first), 1))
        at = first[term]
        letters = ragged_take(data, np.column_stack([start[at], end[at]]).ravel(), 2 * np.arange(len(at)))
        ends = np.concatenate([[0], np.cumsum(end[at] - start[at])]).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters))
        member = pa.array(member[group])
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(member), batch.column("source").take(member), terms, pa.array(times), pa.array(documents)],
            ["lang", "source", "term", "times", "documents"],
        )


def share(times: Column, all_times: Column, terms: Column) -> Column:
    """Smoothed share of a term that makes up ``times`` of ``all_times``, exactly rounded down."""
    whole = (all_times + SMOOTHING * terms).cast("decimal(20, 0)")
    return F.call_function("div", (times + SMOOTHING).cast("decimal(20, 0)") * F.lit(PARTS).cast("decimal(10, 0)"), whole) + 1


def distance(p: Column, q: Column) -> Column:
    """Squared difference of two shares relative to their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def path_tree(
    trunk: np.ndarray, starts: np.ndarray, items: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the prefix tree of sorted paths, as positions in ``items``, and their multiplicities.

    Path i has ``items`` (one row each) from ``starts[i]`` to ``starts[i + 1]`` and occurs
    ``times[i]`` times. Paths of different ``trunk`` share nothing. A node stands where its
    path is met first, right after its ancestors.
    """
    size = np.diff(starts)
    row = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(items)) - starts[row]
    before = starts[row - 1] + depth
    shared = (row > 0) & (depth < size[row - 1]) & (trunk[row] == trunk[row - 1])
    shared[shared] = (items[shared] == items[before[shared]]).all(1)
    apart = np.concatenate([[0], np.cumsum(~shared)])
    shared = apart[1:] == apart[starts[row]]
    common = np.bincount(row[shared], minlength=len(size))
    nodes, sums = np.flatnonzero(~shared), np.concatenate([[0], np.cumsum(times)])
    through = np.zeros(len(nodes), np.int64)
    for d in range(int(size.max(initial=0))):
        # A node ends at the next path that leaves it.
        leaving = np.append(np.flatnonzero(common <= d), len(size))
        here = np.flatnonzero(depth[nodes] == d)
        begin = row[nodes[here]]
        through[here] = sums[leaving[np.searchsorted(leaving, begin, "right")]] - sums[begin]
    return nodes, through


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What pairs of sources that share terms differ from the sum of both alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path")
        starts = np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy())])
        flat = paths.flatten()
        names = flat.field("source").dictionary_encode()
        source, p, absent = names.indices.to_numpy().astype(np.int64), *(flat.field(c).to_numpy() for c in ("p", "absent"))
        trunk = batch.column("lang").dictionary_encode()
        lang = trunk.indices.to_numpy()
        nodes, times = path_tree(lang, starts, np.column_stack([source, p]), batch.column("times").to_numpy())
        row = np.searchsorted(starts, nodes, "right") - 1
        depth, hop, keys, values = nodes - starts[row], 1, [], []
        while (more := depth >= hop).any():
            nodes, times, row, depth = nodes[more], times[more], row[more], depth[more]
            above = nodes - hop
            value = (
                _distance(p[nodes], p[above])
                - _distance(p[nodes], absent[above])
                - _distance(absent[nodes], p[above])
                + _distance(absent[nodes], absent[above])
            )
            pair, place = np.unique(
                np.column_stack([lang[row], source[above], source[nodes]]), axis=0, return_inverse=True
            )
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, place.ravel(), value * times)
            keys.append(pair)
            values.append(total)
            hop += 1
        if keys:
            key = np.concatenate(keys)
            yield pa.RecordBatch.from_arrays(
                [
                    trunk.dictionary.take(pa.array(key[:, 0])),
                    names.dictionary.take(pa.array(key[:, 1])),
                    names.dictionary.take(pa.array(key[:, 2])),
                    pa.array(np.concatenate(values)),
                ],
                ["lang", "source", "other", "value"],
            )


def source_divergence(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """For each source of a language, how far apart the others are and which terms stand out.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 for the
    highest value; equal ones go by item. In part ``pair`` the items are all other sources of
    the language. In part ``term`` they are terms that the source uses more than the language
    as a whole, TOP_TERMS at most. Null texts, languages and sources count as empty ones, and
    repeated rows as further documents. An empty table gives no rows. The result has a row
    for each pair of sources, so they should be far fewer than documents.
    """
    texts = documents.select(
        *(
            F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
            for name, column in (("text", text_column), ("lang", lang_column), ("source", source_column))
        )
    )
    by_source = (
        texts.mapInArrow(_term_counts, "lang string, source string, term string, times long, documents long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    )
    rows = written(
        by_source.groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("times").alias("times"),
            F.sort_array(F.collect_list(F.struct("source", "times"))).alias("sources"),
        )
        .where(F.col("documents") >= FEWEST_DOCUMENTS),
        "term-rows",
    )
    sizes = rows.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("times").alias("times"))
    of_source = F.struct("source", F.coalesce("times", F.lit(0)).alias("times"))
    languages = written(
        texts.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(of_source)).alias("sizes"))
        .join(rows.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("times").alias("all_times")), "lang", "left")
        .select("lang", "sizes", F.coalesce("terms", F.lit(0)).alias("terms"), "all_times"),
        "term-totals",
    )

    def with_shares(item: Column) -> Column:
        size = F.col("sizes")[item["source"]]
        return F.struct(
            item["source"].alias("source"),
            share(item["times"], size, F.col("terms")).alias("p"),
            share(F.lit(0), size, F.col("terms")).alias("absent"),
        )

    paths = rows.join(languages, "lang").select(
        "lang",
        "term",
        share(F.col("times"), F.col("all_times"), F.col("terms")).alias("q"),
        F.transform("sources", with_shares).alias("path"),
    )
    alike = written(paths.groupBy("lang", "path").agg(F.count("*").alias("times")), "term-paths")

    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("size"), F.col("terms"))).alias("absent")
    sources = languages.select("lang", "terms", F.explode("sizes").alias("source", "size")).select(
        "lang", "terms", "source", absent
    )
    others = sources.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pairs = sources.join(others, "lang").where("source <> other")
    without_terms = F.when(F.col("terms") > 0, F.col("terms") * distance(F.col("absent"), F.col("other_absent")))
    of_one = (
        alike.select("lang", "times", F.inline("path"))
        .groupBy("lang", "source", "p", "absent")
        .agg(F.sum("times").alias("times"))
        .join(others, "lang")
        .where("source <> other")
        .withColumn(
            "value",
            F.col("times")
            * (distance(F.col("p"), F.col("other_absent")) - distance(F.col("absent"), F.col("other_absent"))),
        )
        .groupBy("lang", "source", "other")
        .agg(F.sum("value").alias("value"))
    )
    of_both = alike.orderBy("lang", "path").mapInArrow(
        _corrections, "lang string, source string, other string, value long"
    )
    either = of_one.unionByName(of_both)
    values = (
        pairs.select("lang", "source", "other", F.coalesce(without_terms, F.lit(0)).alias("value"))
        .unionByName(either)
        .unionByName(either.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
        .groupBy("lang", "source", F.col("other").alias("item"))
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )
    terms = (
        paths.select("lang", F.col("term").alias("item"), "q", F.inline("path"))
        .where("p > q")
        .select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    )
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(best).alias("rank")]
    return values.select(*columns).unionByName(terms.select(*columns).where(F.col("rank") <= TOP_TERMS))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of ``documents`` compared within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
