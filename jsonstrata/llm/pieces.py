"""SentencePiece encoding that keeps the source position of every piece, and its inverse.

The model file's compiled character map (a double-array trie) rewrites the
longest matching prefix at each position; each rewritten character remembers the
bytes it came from.  Pieces merge by score inside words, words are cached, and
every piece is projected back to a byte span of the original text.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonstrata.llm.tables import read_table

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = float("inf")
CACHED_WORDS = 1 << 18
ROWS_PER_BATCH = 256


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, data[at : at + size]
            at += size


class CharacterMap:
    """Longest-prefix rewriting through a compiled character map; empty means identity."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.targets = compiled[4 + size :]

    def _longest(self, text: bytes, at: int) -> tuple[int, int]:
        """Length of the longest key that starts at ``at`` and where its replacement lies; 0 if none."""
        units, best = self.units, (0, 0)
        node = self._child_base(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._child_base(unit)
            if unit >> 8 & 1:
                best = (end + 1 - at, units[node] & 0x7FFFFFFF)
        return best

    @staticmethod
    def _child_base(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def apply(self, text: str) -> tuple[str, list[int] | None]:
        """The rewritten text and, per character, the byte it starts at in the source (None: unchanged)."""
        if not self.units:
            return text, None
        data, out, starts, at = text.encode(), [], [], 0
        while at < len(data):
            size, target = self._longest(data, at)
            if size:
                new = self.targets[target : self.targets.index(b"\0", target)].decode()
            else:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at : at + size].decode()
            out.append(new)
            starts += [at] * len(new)
            at += size
        return "".join(out), starts


class PieceCodec:
    """Encoder and decoder for one BPE model, given as the bytes of its file.

    Handles models with byte fallback and no user-defined or unused pieces.
    """

    def __init__(self, model: bytes):
        pieces, norm = [], {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif number == 3:
                norm = dict(_fields(value))
        if {kind for _, _, kind in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("models with user-defined or unused pieces are not supported")
        if norm.get(4, 1) or not norm.get(5, 1):
            raise ValueError("models that remove extra white space or keep it unescaped are not supported")
        self.map = CharacterMap(norm.get(2, b""))
        self.prefix = " " if norm.get(3, 1) else ""
        self.id = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.cost = {text: -score for text, score, kind in pieces if kind == NORMAL}.get
        self.bytes = {int(text[1:-1], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == BYTE}
        self.end_id = next(i for i, (text, _, _) in enumerate(pieces) if text == "</s>")
        self.surface = [
            bytes([int(text[1:-1], 16)]) if kind == BYTE
            else b"" if kind == CONTROL
            else b" \xe2\x81\x87 " if kind == UNKNOWN
            else text.replace(SPACE, " ").encode()
            for text, _, kind in pieces
        ]
        # Pieces hold the space sign only in front, so no merge crosses from one word to the next.
        if any(SPACE in text.lstrip(SPACE) for text in self.id):
            raise ValueError("models whose pieces span words are not supported")
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        # Neighbours that stand together in no piece are never merged: words fall apart between them.
        self.joined = {text[i : i + 2] for text in self.id for i in range(len(text) - 1)}
        self.word = functools.lru_cache(maxsize=CACHED_WORDS)(self._word)
        self.part = functools.lru_cache(maxsize=CACHED_WORDS)(self._part)

    def _merge(self, word: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first among equals, until none is a piece."""
        parts, cost = list(word), self.cost
        if len(parts) > 200:
            return self._merge_long(parts)
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            at = costs.index(least)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], NEVER)
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], NEVER)
        return parts

    def _merge_long(self, parts: list[str | None]) -> list[str]:
        """The same with a queue of pairs and linked neighbours, for long words."""
        cost, n = self.cost, len(parts)
        left, right, queue = list(range(-1, n - 1)), [*range(1, n), -1], []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (found := cost(parts[a] + parts[b], NEVER)) < NEVER:
                heapq.heappush(queue, (found, a, b, len(parts[a]) + len(parts[b])))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, size = heapq.heappop(queue)
            if parts[a] is None or parts[b] is None or right[a] != b or len(parts[a]) + len(parts[b]) != size:
                continue
            parts[a], parts[b], right[a] = parts[a] + parts[b], None, right[b]
            if right[b] >= 0:
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in parts if p is not None]

    def _word(self, word: str) -> bytes:
        """For each piece of a word its id and how many normalised characters it covers, as 32-bit values."""
        joined = self.joined
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined]
        return b"".join([self.part(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)])])

    def _part(self, word: str) -> bytes:
        """The same for a stretch of a word that no merge leaves."""
        found = array("i")
        for part in self._merge(word):
            if part in self.id:
                found.extend((self.id[part], len(part)))
            else:  # a character without a piece becomes its bytes; the last one closes its span
                raw = part.encode()
                for left, byte in zip(range(len(raw) - 1, -1, -1), raw):
                    found.extend((self.bytes[byte], 0 if left else 1))
        return found.tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and the source byte span ``[start, end)`` of each piece, the end id last.

        The added leading space has no source and is left out of the first span.
        Byte pieces of one character share its span.
        """
        normal, starts = self.map.apply(text)
        words = self.words.findall((self.prefix + normal).replace(" ", SPACE)) if normal else []
        ids, sizes = np.frombuffer(b"".join(map(self.word, words)), "i4").reshape(-1, 2).T
        source_size = len(text) if text.isascii() else len(text.encode())
        if starts is None and source_size == len(text):
            bounds = np.arange(len(text) + 1)
        elif starts is None:
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            bounds = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        else:
            bounds = np.array([*starts, source_size])
        stops = np.cumsum(sizes)
        first = np.maximum(stops - sizes - len(self.prefix), 0)
        last = np.maximum(stops - len(self.prefix), 0)
        inside = np.flatnonzero(sizes == 0)
        if len(inside):  # leading bytes of a character take the span of its last byte
            closing = np.flatnonzero(sizes)
            last[inside] = last[closing[np.searchsorted(closing, inside)]]
        end = np.array([source_size])
        return np.append(ids, self.end_id), np.append(bounds[first], end), np.append(bounds[last], end)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the leading space that encoding adds."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype("i4")
    return pa.ListArray.from_arrays(ends, np.concatenate(values).astype("i4"))


def encode_texts(df: DataFrame, model_file: str, key: str = "doc_id", decode: bool = False) -> DataFrame:
    """``key, ids, starts, ends``: the pieces of every whole ``text`` and their source bytes.

    A NULL or empty text has the end id alone.  Repeated rows stay repeated.
    With ``decode``, ``decoded`` holds the text that the ids decode to, found in
    the same pass, so that ids need not be sent to Python again.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kind = df.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decode

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                coded = [codec.encode(text.as_py() or "") for text in part.column(1)]
                columns = [part.column(0), *(_lists(list(values)) for values in zip(*coded))]
                names = [key, "ids", "starts", "ends"]
                if decode:
                    columns.append(pa.array([codec.decode(ids.tolist()) for ids, _, _ in coded], pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.select(key, F.col("text").cast("string")).mapInArrow(run, schema)


def decode_texts(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``: the text of the column ``ids`` (NULL for NULL)."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decoded(ids):
        codec = _codec(model)
        return ids.map(lambda row: codec.decode(row.tolist()), na_action="ignore")

    return df.withColumn("decoded", decoded("ids"))


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(read_table(spark, base_dir, "documents"), model, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("n_bytes"),
    )
