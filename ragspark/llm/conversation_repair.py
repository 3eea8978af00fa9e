"""The cheapest edits that give conversations alternating roles and whole texts.

A sound conversation has an optional system turn, then user and assistant in turns;
one without any turns is sound as well. ``audit_conversations`` counts what is wrong
with each conversation and searches its edits by iterative-deepening A*;
``repair_conversations`` carries them out. The search sees one letter a turn: texts
never gather in one place, and long conversations are searched part by part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, count, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ragspark.llm.tables import written
from ragspark.session import share_package

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # costs of edits, and of a truncated text that stays
WHITE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}  # role initials that may come next, by the last one
DUE = {last: follow[-1] for last, follow in FOLLOW.items()}  # the one that an edit can supply
SOUND = ("", "a")  # last initials with which a conversation may end
PART = 64  # turns searched at once
# From any last initial, the rest costs at most this much more than from any other: two inserts.
SLACK = 2 * INSERT
BATCH = 1000


@lru_cache(maxsize=None)
def _edits(turn: str, last: str) -> list[tuple[str, int, int, str]]:
    """Edits possible at a turn ('' after the last one), in ASCII order: letter, cost, turns used up, last initial then."""
    edits = [("D", DELETE, 1, last)] if turn else []
    edits.append(("I", INSERT, 0, DUE[last]))
    if turn and turn != "x":
        extra = TRUNCATED * turn.isupper()
        if turn.lower() in FOLLOW[last]:
            edits.append(("K", extra, 1, turn.lower()))
        edits.append(("R", REROLE + extra, 1, DUE[last]))
    return edits


@lru_cache(maxsize=50_000)
def search(turns: str, last: str = "", ends: tuple[str, ...] = SOUND, most: int | None = None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns``, the ASCII-least of equally cheap ones.

    A turn is the initial of its role (o for others than s, u and a), in upper case if
    its text is truncated, or x if it has to go. ``last`` is the role initial before
    them, ``ends`` are the ones allowed after them. None if they cost over ``most``.

    The search goes depth first, in ASCII order of the edits, as far as a bound on the
    cost allows. The bound rises until a path is found, so the first one found is the answer.
    """
    least = list(accumulate((0 if turn.islower() and turn != "x" else DELETE for turn in reversed(turns)), initial=0))[::-1]
    failed: dict[tuple[int, str], int] = {}  # the most that was left to spend where no path was found

    def find(at: int, last: str, left: int) -> str | None:
        if at == len(turns) and last in ends and left >= 0:
            return ""
        if least[at] > left or failed.get((at, last), -1) >= left:
            return None
        for letter, cost, used, then in _edits(turns[at:at + 1], last):
            rest = find(at + used, then, left - cost)
            if rest is not None:
                return letter + rest
        failed[at, last] = left
        return None

    for bound in count(least[0]):
        if most is not None and bound > most:
            return None
        if (found := find(0, last, bound)) is not None:
            return bound, found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation of any length sound.

    Every part but the last is searched for each role initial that it can begin and end
    with; for each end the best way to it is kept. Ways that cost over SLACK more than
    another can't be part of the answer.
    """
    ways, sure = {"": (0, "")}, []  # what all ways have in common moves to ``sure``
    starts = range(0, max(len(turns), 1), PART)
    for at in starts[:-1]:
        part, found = turns[at:at + PART], {}
        for last, (cost, letters) in ways.items():
            least = search(part, last, tuple(FOLLOW))[0]
            for end in FOLLOW:
                if way := search(part, last, (end,), least + SLACK):
                    way = cost + way[0], letters + way[1]
                    found[end] = min(way, found.get(end, way))
        cheapest = min(cost for cost, _ in found.values())
        sure.append(commonprefix([letters for cost, letters in found.values() if cost <= cheapest + SLACK]))
        ways = {end: (cost, letters[len(sure[-1]):]) for end, (cost, letters) in found.items() if cost <= cheapest + SLACK}
    ends = ((last, way, search(turns[starts[-1]:], last)) for last, way in ways.items())
    cost, letters = min((way[0] + end[0], way[1] + end[1]) for _, way, end in ends)
    return cost, "".join([*sure, letters])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, BATCH).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with nulls as one space, and a digest that orders texts of one turn and role."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role, text)
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256)))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``conversations`` (conv_id, turn, role, text), and its cheapest edits.

    Turns are taken in order of their numbers, null first; those of one number by role
    and text. A turn is blank, or else a duplicate of an earlier one's role and text, or
    else truncated (its last visible character is none of .!?). Blank and duplicate ones
    have to be deleted. Columns: conv_id, gaps (numbers missing between the turns),
    blank, duplicate, truncated, illegal (neighbours whose roles don't follow each
    other), cost, audit (a letter an edit: keep, rerole, delete, insert). Null roles and
    texts count as one space; a null conv_id is a conversation; other columns are ignored.
    """
    share_package(conversations.sparkSession)
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    rows = _turns(conversations).select("conv_id", "turn", "role", "digest", end.alias("end")).repartition("conv_id")
    rows = (rows.withColumn("again", again).sortWithinPartitions("conv_id", "turn", "role", "digest", "again")
            .select("conv_id", "turn", F.left("role", F.lit(1)), "end", "again"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([conversations.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in counts),
                           T.StructField("audit", T.StringType())])

    def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            first = before = last = None
            numbers = blank = duplicate = truncated = illegal = 0
            turns = bytearray()
            for _, number, initial, end, again in rows:
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                if number is not None:
                    first = number if first is None else first
                    numbers += number != before
                    before = number
                letter = initial if initial in ROLES else "o"
                if not end or again:
                    letter = "x"
                    blank, duplicate = blank + (not end), duplicate + bool(end)
                elif end not in ".!?":
                    letter = letter.upper()
                    truncated += 1
                turns += letter.encode()
                last = initial
            gaps = 0 if first is None else before - first + 1 - numbers
            yield conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(turns.decode())

    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _batches(audits(batches), arrow), schema)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of ``conversations`` after the edits of ``audits`` (conv_id, audit): conv_id, step, edit, role, text.

    Steps count from 0. Inserted turns have an empty text. All turns of a conversation
    are in one partition, in order, so that what follows can read them as a stream.
    """
    share_package(conversations.sparkSession)
    turns = _turns(conversations)
    # A conversation's audit comes before its turns.
    both = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "digest", "text").unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    both = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.isnotnull("role"), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text"))
    schema = T.StructType([conversations.schema["conv_id"], T.StructField("step", T.LongType()),
                           *(T.StructField(n, T.StringType()) for n in ("edit", "role", "text"))])

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            last, step = "", 0
            for edit in next(rows)[1]:
                role, text = next(rows)[2:] if edit != "I" else ("", "")
                if edit == "D":
                    continue
                if edit != "K":
                    role = ROLES[DUE[last]]
                last = role[0]
                yield conv_id, step, edit, role, text
                step += 1

    arrow = to_arrow_schema(schema)
    return both.mapInArrow(lambda batches: _batches(repaired(batches), arrow), schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """The columns of ``audit_conversations``, and the SHA-256 of each repaired conversation.

    That is taken of its turns as ``role:text``, joined by line feeds, so that equal
    repairs can be told without keeping their texts.
    """
    audits = written(audit_conversations(conversations), "conversation-audits")
    conv_id = audits.schema["conv_id"]
    schema = T.StructType([conv_id, T.StructField("repaired_sha256", T.StringType())])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = sha256()
            for _, step, _, role, text in rows:
                digest.update(("\n" * (step > 0) + f"{role}:{text}").encode())
            yield conv_id, digest.hexdigest()

    arrow = to_arrow_schema(schema)
    found = repair_conversations(conversations, audits).mapInArrow(lambda batches: _batches(digests(batches), arrow), schema)
    found = found.withColumnRenamed("conv_id", "id")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return audits.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(*audits.columns, digest)
