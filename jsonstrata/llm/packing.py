"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are cut only when they are longer than a sequence.  Packing runs in
rounds over *size classes*: all pieces of one length are matched at once to the
smallest gaps that still take them, the i-th piece to the i-th gap; the gaps
shrink and move to their new class, and what found no gap goes to the next
round or opens new sequences.  A sequence of ``capacity`` tokens has at most
``capacity`` lengths and gap sizes, so the matching works on counts whose number
does not depend on the corpus; pieces are ranked inside their class by Spark.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonstrata.llm.tables import read_table, schema_of, stored

# How byte-level BPE splits a text before merging (contractions, words, numbers, signs, white space).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHED_WORDS = 1 << 19
# Parts into which a length class is split for ranking, so that no task orders a whole class.
RANK_PARTS = 256


@functools.lru_cache(maxsize=2)
def token_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian unsigned 32-bit values.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Words repeat,
    so each is merged once and remembered; a text where white space runs meet
    or a special token occurs is encoded as a whole.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    spec = json.loads(tokenizer)
    special = [t["content"] for t in spec["added_tokens"]]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merger = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    together = re.compile("|".join([r"\s ", *map(re.escape, special)]))

    def ids(text: str) -> bytes:
        return array("I", merger.encode_ordinary(text)).tobytes()

    after_space = functools.lru_cache(maxsize=CACHED_WORDS)(lambda word: ids(" " + word))

    def encode(text: str) -> bytes:
        if together.search(text):
            return array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        return ids(first) + b"".join(map(after_space, rest))

    return encode


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids end with ``end_id``.  One of more than ``capacity`` ids is
    cut so that only its first piece may be shorter than ``capacity``.  A NULL or
    empty text is one piece holding the end id; repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_encoder(tokenizer), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total, capacity), total]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, schema_of(docs, "piece int, start long, length long, ids_crc32 long"))


def match_classes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit over size classes: ``(length, first rank, end rank, first sequence, offset)``.

    Pieces of ``length`` with ranks in the half-open range lie at ``offset`` of
    consecutive sequences.  Longer pieces are placed first.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap size: runs of (first sequence, how many)
    sizes: list[int] = []
    placed, opened = [], 0

    def free(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                insort(sizes, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                more = -(-(total - rank) // (capacity // length))
                free(capacity, opened, more)
                opened += more
                continue
            gap = sizes[at]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            used = min(many, total - rank)
            placed.append((length, rank, rank + used, first, capacity - gap))
            free(gap, first + used, many - used)
            free(gap - length, first, used)
            rank += used
    return placed


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with a ``length`` from 1 to ``capacity``."""
    spark = pieces.sparkSession
    parts = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    per_part = parts.groupBy("length", "_part").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most capacity x RANK_PARTS rows, whatever the corpus holds.
    bases = per_part.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, _from long, _to long, _sequence long, offset long"
    slots = spark.createDataFrame(match_classes(counts, capacity), schema)
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = parts.withColumn("_rank", rank - 1).join(bases, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    found = ranked.join(F.broadcast(slots), "length").where("_rank >= _from and _rank < _to")
    return found.select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row for each piece with its place in a sequence."""
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, end_id), "token_pieces")
    return pack(pieces, capacity)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer)
