"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``k`` least distinct hashes of a text's shingles.  The sketch
of a union is the bottom k of the merged sketches, and two sketches estimate
how alike two texts are, how much of one lies in the other, and how many
distinct shingles a text has.  All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonstrata.llm.tables import read_table

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Ascending bottom-k hashes of the text's shingles; a shorter text is one shingle, a blank one has none."""
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")

    def hashes(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - (words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, words)))

    least = _let(found, lambda t: F.when(F.size(t) > 0, F.slice(F.sort_array(F.array_distinct(hashes(t))), 1, k)))
    return F.coalesce(least, F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two shingle sets; 1 for two empty sets."""
    both = F.array_intersect(a, b)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        _let(merged(a, b, k), lambda u: F.size(F.array_intersect(u, both)) / F.size(u))
    )


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _range_of(order: str, cuts: list) -> Column:
    """Number of cuts below the row's ``order``; rows without one form the range -1."""
    below = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(order))) if cuts else F.lit(0)
    return F.when(F.col(order).isNull(), F.lit(-1)).otherwise(below)


def with_next_row(rows: DataFrame, order: str, payload: str, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``next``: ``payload`` of the row that follows in descending ``order``; the first follows the last.

    Rows with equal ``order`` follow each other by ``payload``, rows without one
    come last.  Rows are dealt into as many ranges as there are shuffle
    partitions, cut at approximate quantiles, and ordered inside each; a range's
    last row takes the first row of the next range.  ``prepare`` adds the payload
    after rows are dealt out, so that it is not shuffled.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = sorted(set(rows.agg(F.percentile_approx(order, shares, 10 * parts)).first()[0] or []))
    placed = rows.withColumn("_range", _range_of(order, cuts))
    firsts = placed.groupBy("_range").agg(F.max(order).alias("_top")).orderBy(F.desc("_range")).collect()
    ranges = [r["_range"] for r in firsts]
    dealt = prepare(placed.repartition("_range"))
    within = Window.partitionBy("_range").orderBy(F.desc_nulls_last(order), payload)
    linked = dealt.withColumn("next", F.lead(payload).over(within))
    # The first row of each range, found among the few rows with the range's highest value.
    tops = spark.createDataFrame([(r["_range"], r["_top"]) for r in firsts], f"_range int, _top {rows.schema[order].dataType.simpleString()}")
    edge = placed.join(F.broadcast(tops), "_range").where(F.col(order).eqNullSafe(F.col("_top")))
    heads = prepare(edge).groupBy("_range").agg(F.min(payload).alias("_head"))
    before = dict(zip([*ranges[1:], *ranges[:1]], ranges))
    names = F.create_map(*[F.lit(v) for pair in before.items() for v in pair]) if before else F.create_map().cast("map<int,int>")
    heads = heads.select(names[F.col("_range")].alias("_range"), "_head")
    return linked.join(heads, "_range", "left").withColumn("next", F.coalesce("next", "_head")).drop("_head", "_range")


def fingerprint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fingerprints react when the last third of each text gives way to the next document's opening.

    NULL texts count as empty.  ``near_edited`` and ``near_next`` estimate the
    resemblance of a document to its edited text and to the next document, in
    descending order of ``doc_id``.
    """
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    own = F.struct("text", sketch(F.col("text")).alias("sketch"))
    pairs = with_next_row(docs, "doc_id", "own", lambda rows: rows.withColumn("own", own))
    n_chars = F.length("own.text")
    replaced = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("own.text", F.lit(1), n_chars - replaced), F.substring("next.text", F.lit(1), replaced))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return pairs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own.sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("own.sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("own.sketch"), F.col("next.sketch")).alias("near_next"),
    )
