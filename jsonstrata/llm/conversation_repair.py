"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn followed by pairs of a user and an
assistant turn.  The cheapest edits that lead there are found by dynamic programming
over the turns (Viterbi): for each last role the repaired part can end with, one
cheapest way survives.  The ways are kept as a tree of backpointers with reference
counts.  As soon as all survivors share an ancestor, the edits up to it are certain and
leave the tree, so a long conversation needs no more memory than its undecided end.
Of equally cheap ways the one whose edits come first in the alphabet survives.  The
survivors are kept in the order of their whole undecided edits, which settles each such
tie as comparing them in full would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What each edit costs; a turn that was cut off and stays costs CUT_OFF more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
# The role, by initial, that an inserted or renamed turn gets after the last one ("" at the start).
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# A conversation may end at the start or after an assistant turn.
COMPLETE = ("", "a")
# SPARE[p, q]: whatever follows, going on from p costs at most so much more than from q.
SPARE = {
    ("a", ""): 2, ("a", "s"): 0, ("a", "u"): 5, ("u", ""): 7, ("u", "s"): 5, ("u", "a"): 5,
    ("", "s"): 0, ("", "a"): 0, ("", "u"): 5, ("s", ""): 12, ("s", "a"): 12, ("s", "u"): 5,
}
TURN_FAULTS = ("blank", "duplicate", "truncated")

# Survivors in the order of their edits: the last role and the cost above the cheapest one's.
Survivors = tuple[tuple[str, int], ...]
# For each new survivor: the place of the survivor it continues, and the edits added.
Links = tuple[tuple[int, str], ...]


def _with_inserts(role: str) -> Iterator[tuple[str, str, int]]:
    """Up to two inserted turns after ``role``: the edits, the role then reached, and the cost."""
    for inserts in range(3):
        yield "I" * inserts, role, inserts * INSERT
        role = NEXT_ROLE[role]


@lru_cache(maxsize=1 << 16)
def next_survivors(survivors: Survivors, initial: str, must_go: bool, cut_off: bool) -> tuple[Survivors, Links, int]:
    """The survivors after one more turn, how they continue the earlier ones, and the rise of the least cost."""
    best: dict[str, tuple[int, int, str]] = {}
    for place, (last, so_far) in enumerate(survivors):
        for edits, role, cost in _with_inserts(last):
            ways = [("D", role, DELETE)]
            if not must_go:
                wanted = NEXT_ROLE[role]
                if initial == wanted or (initial == "s" and role == ""):
                    ways.append(("K", initial, KEEP + CUT_OFF * cut_off))
                if initial != wanted:
                    ways.append(("R", wanted, REROLE + CUT_OFF * cut_off))
            for edit, reached, more in ways:
                way = (so_far + cost + more, place, edits + edit)
                best[reached] = min(way, best.get(reached, way))
    hopeless = {q for q in best for p in best if p != q and best[p][0] + SPARE[p, q] < best[q][0]}
    alive = sorted((place, edits, role, cost) for role, (cost, place, edits) in best.items() if role not in hopeless)
    least = min(cost for *_, cost in alive)
    return tuple((role, cost - least) for _, _, role, cost in alive), tuple((p, e) for p, e, *_ in alive), least


class EditTree:
    """Undecided edits as a tree of backpointers, one layer for each turn, with a count of references to every node."""

    def __init__(self) -> None:
        self.decided: list[str] = []
        self._layers: list[tuple[Links, bytearray]] = []
        self._first = 0  # layers before this one are decided

    def add(self, links: Links) -> None:
        if self._first < len(self._layers):
            references = self._layers[-1][1]
            references[:] = bytes(len(references))
            for parent, _ in links:
                references[parent] += 1
            for node, count in enumerate(references):
                if count == 0:
                    self._release(len(self._layers) - 1, node)
        self._layers.append((links, bytearray(b"\1" * len(links))))
        self._decide()

    def _release(self, layer: int, node: int) -> None:
        """Take back the reference of a node that nothing refers to any more, and so on up the tree."""
        while layer > self._first:
            node = self._layers[layer][0][node][0]
            layer -= 1
            references = self._layers[layer][1]
            references[node] -= 1
            if references[node]:
                return

    def _decide(self) -> None:
        """Emit the edits of the oldest layers as long as all survivors share one node there."""
        while self._first < len(self._layers):
            links, references = self._layers[self._first]
            shared = [node for node, count in enumerate(references) if count]
            if len(shared) > 1:
                break
            self.decided.append(links[shared[0]][1])
            self._first += 1
        if self._first > 1024 and 2 * self._first > len(self._layers):
            del self._layers[: self._first]
            self._first = 0

    def undecided(self) -> int:
        """Layers the tree still holds."""
        return len(self._layers) - self._first

    def finish(self, node: int, last: str) -> str:
        """All edits of the way that ends in the survivor ``node``, followed by ``last``."""
        edits = [last]
        for links, _ in reversed(self._layers[self._first :]):
            node, own = links[node]
            edits.append(own)
        return "".join(self.decided) + "".join(reversed(edits))


class Repair:
    """The state of one conversation while its turns are read in order."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(TURN_FAULTS, 0)
        self.illegal = self.cost = 0
        self._turns: tuple[int, int, int] | None = None  # least, latest and number of distinct turn numbers
        self._before: str | None = None
        self._survivors: Survivors = (("", 0),)
        self._tree = EditTree()

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self._before is not None and self._before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self._before = initial
        if turn is not None:
            least, latest, distinct = self._turns or (turn, turn, 1)
            self._turns = least, turn, distinct + (turn != latest)
        must_go = fault in ("blank", "duplicate")
        self._survivors, links, rise = next_survivors(self._survivors, initial, must_go, fault == "truncated")
        self.cost += rise
        self._tree.add(links)

    def gaps(self) -> int:
        if self._turns is None:
            return 0
        least, latest, distinct = self._turns
        return latest - least + 1 - distinct

    def result(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits."""
        ways = [
            (cost + more, place, edits)
            for place, (last, cost) in enumerate(self._survivors)
            for edits, role, more in _with_inserts(last)
            if role in COMPLETE
        ]
        cost, place, edits = min(ways)
        return self.cost + cost, self._tree.finish(place, edits)


_PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_SPACE = " \t\n\v\f\r"


def _order(*before: str) -> list[Column]:
    """Turns by number (none first), then by role and text."""
    return [*map(F.col, before), F.asc_nulls_first("turn"), F.col("role"), F.col("_text")]


def _plain(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, _text``: NULL roles and texts as empty ones; ``_text`` stands for the text where its content is not needed."""
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *named).withColumn("_text", F.xxhash64("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For every conversation its faults and the cheapest edits that repair it.

    ``turns`` holds ``conv_id, turn, role, text``.  A turn is ``blank``, a ``duplicate``
    of an earlier one with the same role and text, or ``truncated`` when it does not end
    a sentence; the first that holds counts.  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other.  ``audit`` has a letter
    for each edit, in order: K keeps a turn, R gives it the other role, D deletes it
    and I inserts an empty one; blank turns and duplicates have to go.

    Turns without a number come first; those with equal numbers are ordered by role and a
    hash of the text.  NULL roles and texts count as empty.  Texts are not shuffled, and a
    conversation is read in order, one batch at a time, however long it is.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    end = F.substring(F.rtrim(F.col("text"), F.lit(_SPACE)), -1, 1)
    flags = _plain(turns).select("conv_id", "turn", "role", "_text", (end == "").alias("_blank"), end.isin(".", "!", "?").alias("_ended"))
    dealt = flags.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "_text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("_blank"), "blank").when(again, "duplicate").when(~F.col("_ended"), "truncated")
    marked = dealt.withColumn("fault", fault).sortWithinPartitions(*_order("conv_id"), F.col("fault").eqNullSafe("duplicate"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        done: list[tuple] = []
        current, repair = None, None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field(0)])
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != current:
                    if repair is not None:
                        done.append((current, repair))
                    current, repair = conv_id, Repair()
                repair.add(turn, initial, fault)
            if len(done) >= 1000:
                yield _plans(done, schema)
                done = []
        if repair is not None:
            yield _plans([*done, (current, repair)], schema)

    narrow = marked.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return narrow.mapInArrow(run, f"conv_id {id_type}, {_PLAN}")


def _plans(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    results = [repair.result() for _, repair in done]
    columns = {
        "gaps": [r.gaps() for _, r in done],
        **{name: [r.faults[name] for _, r in done] for name in TURN_FAULTS},
        "illegal": [r.illegal for _, r in done],
        "cost": [cost for cost, _ in results],
    }
    arrays = [pa.array([conv_id for conv_id, _ in done], schema.field(0).type), *(pa.array(c, pa.int64()) for c in columns.values())]
    return pa.RecordBatch.from_arrays([*arrays, pa.array([audit for _, audit in results], pa.string())], names=["conv_id", *columns, "audit"])


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the conversations of ``turns`` after the edits in ``plans``.

    ``plans`` comes from :func:`plan_repairs` over the same turns.  Turns are numbered
    anew from 0.  Those of a conversation follow one another, in order, in one
    partition of the result.  A conversation that loses all turns has no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    given = _plain(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conv_id", "audit").where("audit is not null")
    # The edits of a conversation precede its turns.
    rows = given.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, role, place = None, "", 0, "", 0
        for batch in batches:
            out: list[tuple] = []

            def inserted() -> None:
                nonlocal at, role, place
                while edits[at : at + 1] == "I":
                    role = NEXT_ROLE[role]
                    out.append((conv_id, place, ROLES[role], ""))
                    at, place = at + 1, place + 1

            for own_id, own_role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    conv_id, edits, at, role, place = own_id, audit, 0, "", 0
                    inserted()
                    continue
                edit, at = edits[at], at + 1
                if edit != "D":
                    role = NEXT_ROLE[role] if edit == "R" else own_role[0]
                    out.append((own_id, place, ROLES[role] if edit == "R" else own_role, text))
                    place += 1
                inserted()
            ids, places, roles, texts = zip(*out) if out else ((), (), (), ())
            arrays = [pa.array(ids, batch.schema.field(0).type), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "turn", "role", "text"])

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(run, f"conv_id {id_type}, turn long, role string, text string")
