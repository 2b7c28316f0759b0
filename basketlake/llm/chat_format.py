"""Chat training sequences in which shared beginnings appear once.

Conversations that start with the same turns form a prefix tree.  Sorted by
their turns, they come in depth-first order, so each task writes its trees in
one pass: a turn's tokens appear once, followed by the turns that continue
it.  Every turn carries the position of its first token along its own
conversation, and the token intervals of its ancestors, which with itself are
all it may attend to.  A very common beginning is repeated in each sequence of
about ``SEQUENCE_TOKENS`` tokens instead of growing one sequence without end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.tokens import TextEncoder, text_encoder

SEQUENCE_TOKENS = 8192
SEQUENCE_CONVERSATIONS = 1000
LEARNT_ROLE = "assistant"

TURN_HEAD, TURN_TAIL = "<s>[INST] {role} [/INST] ", "</s>"
CONTROL = re.compile(r"<s>|</s>|\[INST\]|\[/INST\]")
PARSED_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?)</s>", re.DOTALL)

SPAN = "struct<start:int,end:int>"
SEQUENCES = (f"ids array<int>, turns array<struct<start:int,end:int,position:int,learn:{SPAN},attends:array<{SPAN}>>>, "
             "conversations array<struct<conv_id:{id},turn:int>>")


def escape(text: str) -> str:
    """Double backslashes, and put one inside every control string."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class _Sequence:
    """One output row while it is being written."""

    def __init__(self, encoder: TextEncoder):
        self.encoder, self.ids, self.turns, self.ends = encoder, [], [], []

    def add(self, role: str, text: str, path: list[int]) -> int:
        parts = [np.frombuffer(self.encoder.encode(p), "<u4").tolist()
                 for p in (TURN_HEAD.format(role=escape(role)), escape(text), TURN_TAIL)]
        start, body = len(self.ids), len(self.ids) + len(parts[0])
        for part in parts:
            self.ids += part
        above = [self.turns[k] for k in path]
        learn = (body, body + len(parts[1])) if role == LEARNT_ROLE else (start, start)
        self.turns.append({"start": start, "end": len(self.ids), "position": sum(t["end"] - t["start"] for t in above),
                           "learn": {"start": learn[0], "end": learn[1]},
                           "attends": [{"start": t["start"], "end": t["end"]} for t in above]})
        return len(self.turns) - 1

    def row(self) -> dict:
        return {"ids": self.ids, "turns": self.turns, "conversations": self.ends}


def _written(conversations: Iterator[tuple[object, list[tuple[str, str]]]], encoder: TextEncoder) -> Iterator[dict]:
    sequence, spoken, path = _Sequence(encoder), [], []
    for conv_id, turns in conversations:
        shared = 0
        while shared < min(len(turns), len(spoken)) and turns[shared] == spoken[shared]:
            shared += 1
        full = len(sequence.ids) >= SEQUENCE_TOKENS or len(sequence.ends) >= SEQUENCE_CONVERSATIONS
        if sequence.ends and (full or not shared):
            yield sequence.row()
            sequence, shared = _Sequence(encoder), 0
        path = path[:shared]
        for role, text in turns[shared:]:
            path.append(sequence.add(role, text, path))
        spoken = turns
        sequence.ends.append({"conv_id": conv_id, "turn": path[-1]})
    if sequence.ends:
        yield sequence.row()


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """Training sequences of a table of turns (``conv_id, turn, role, text``).

    Per row: ``ids``; ``turns`` with their token range, first position id, the
    tokens to learn (``assistant`` texts) and the ancestor intervals they
    attend to; ``conversations`` with the last turn of each.  Turns are
    ordered by number, ties by role and text; null roles and texts are empty;
    rows with a null ``conv_id`` are one conversation.
    """
    model = conversations.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = SEQUENCES.replace("{id}", conversations.schema["conv_id"].dataType.simpleString())
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = (whole.withColumn("path", path).repartitionByRange("path", "conv_id")
               .sortWithinPartitions("path", "conv_id").select("conv_id", "turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["conv_id"], [(t["role"], t["text"]) for t in r["turns"]]) for b in batches for r in b.to_pylist())
        for row in _written(rows, text_encoder(model.value)):
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return ordered.mapInArrow(run, schema)


def read_conversations(sequences: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each conversation as its sequence holds it: ``conv_id, formatted, turns, learnt``.

    ``formatted`` is the decoded text that its last turn attends to, ``turns``
    the roles and texts parsed from it, ``learnt`` the unescaped texts under
    the loss mask.
    """
    model = sequences.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, formatted string, turns array<struct<role:string,text:string>>, learnt array<string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = text_encoder(model.value).decode
        for row in (r for b in batches for r in b.to_pylist()):
            ids, texts, learnt = row["ids"], {}, {}
            for t in row["turns"]:
                texts[t["start"]] = decode(ids[t["start"]:t["end"]])
                part = t["learn"]
                # A turn without a part to learn has an empty mask at its very start.
                learnt[t["start"]] = [unescape(decode(ids[part["start"]:part["end"]]))] if part["end"] > t["start"] else []
            found = []
            for end in row["conversations"]:
                last = row["turns"][end["turn"]]
                starts = [*[a["start"] for a in last["attends"]], last["start"]]
                text = "".join(texts[s] for s in starts)
                found.append({"conv_id": end["conv_id"], "formatted": text, "learnt": [x for s in starts for x in learnt[s]],
                              "turns": [{"role": unescape(m[1]), "text": unescape(m[2])} for m in PARSED_TURN.finditer(text)]})
            yield pa.RecordBatch.from_pylist(found, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return sequences.mapInArrow(run, schema)
