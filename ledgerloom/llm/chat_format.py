"""Chat records of any known layout as one training text with a loss mask.

The nested paths of the fields that hold a record's turns, hashed, are its schema fingerprint;
ids, sources and other fields beside them do not matter. The fingerprint selects a declarative mapping that says where the turns are, so prompt, instruction and
message layouts all become the same canonical turns. A template then marks each turn, and
control strings inside texts are escaped so that the turns can be read back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Layouts by their field paths. ``each`` names a list whose items give one turn each, as (role
#: field, text field); ``turns`` lists (role, text field) pairs of a flat record. Fields in
#: ``optional`` may be missing.
LAYOUTS = (
    {"each": "messages", "turn": ("role", "content")},
    {"each": "messages", "turn": ("role", "text")},
    {"each": "conversations", "turn": ("from", "value")},
    {"turns": (("system", "system"), ("user", "prompt"), ("assistant", "completion")), "optional": ("system",)},
    {"turns": (("system", "system"), ("user", "prompt"), ("assistant", "response")), "optional": ("system",)},
    {"turns": (("system", "system"), ("user", "question"), ("assistant", "answer")), "optional": ("system",)},
    {"turns": (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), "optional": ("system", "input"), "join": "\n\n"},
)
#: Role names of other layouts and the canonical ones.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: object, at: str = "") -> set[str]:
    """The nested paths of all fields that hold a value; list items share the path ``[]``."""
    if isinstance(record, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in record.items()))
    if isinstance(record, list):
        return set().union({f"{at}[]"}, *(field_paths(v, f"{at}[]") for v in record))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


#: Paths that hold turns: those of each list of turns, and the fields of flat records.
LISTS = {name: {f"{name}[]"} | {f"{name}[].{field}" for x in LAYOUTS if x.get("each") == name for field in x["turn"]} for name in ("messages", "conversations")}
FLAT = {name for x in LAYOUTS for _, name in x.get("turns", ())}


def turn_paths(record: dict) -> set[str]:
    """The paths of ``record`` that hold its turns. A list of turns goes before flat fields, which often
    repeat its first turn."""
    paths = field_paths(record)
    for name, known in LISTS.items():
        if f"{name}[]" in paths:
            return paths & known
    return paths & FLAT


def _mappings() -> dict[str, dict]:
    """Every layout under the fingerprints of its possible sets of fields."""
    found = {}
    for layout in LAYOUTS:
        if "each" in layout:
            items = f"{layout['each']}[]"
            role, text = (f"{items}.{name}" for name in layout["turn"])
            for paths in ({items, role, text}, {items}):  # with turns, and without any
                found.setdefault(fingerprint(paths), layout)
        else:
            optional = layout.get("optional", ())
            for chosen in range(1 << len(optional)):
                missing = {name for i, name in enumerate(optional) if chosen >> i & 1}
                found.setdefault(fingerprint({name for _, name in layout["turns"]} - missing), layout)
    return found


MAPPINGS = _mappings()


def _are_texts(fields: dict, names: Iterable[str]) -> bool:
    return all(isinstance(fields.get(name), str | None) for name in names)


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """The turns (role, text) of a record, or None if its layout is unknown or a role or text is
    not a string. Null and missing texts count as empty; neighbouring parts of one role in an
    instruction record are one turn."""
    layout = MAPPINGS.get(fingerprint(turn_paths(record)))
    if layout is None:
        return None
    if "each" in layout:
        items = record[layout["each"]]
        if not all(isinstance(t, dict) and _are_texts(t, layout["turn"]) for t in items):
            return None
        role, text = layout["turn"]
        return [(ROLES.get(t.get(role), t.get(role)) or "", t.get(text) or "") for t in items]
    if not _are_texts(record, [name for _, name in layout["turns"]]):
        return None
    turns: list[tuple[str, str]] = []
    for role, name in layout["turns"]:
        if name in record and (record[name] or name not in layout.get("optional", ())):
            if turns and turns[-1][0] == role:
                turns[-1] = role, turns[-1][1] + layout["join"] + (record[name] or "")
            else:
                turns.append((role, record[name] or ""))
    return turns


def escape(text: str) -> str:
    """A backslash goes into every ``<|``, and one more into what looks like an escaped one."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the spans of it (code points, end exclusive) that count for the
    loss: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for block in formatted.split(START)[1:]:
        role, _, text = block[: -len(END) - 1].partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


_SPANS = "array<struct<start:int,end:int>>"


def format_chats(records: DataFrame, id_column: str = "id", record_column: str = "record") -> DataFrame:
    """Per row of ``records`` (an id and a JSON record): the id, ``fingerprint``, ``formatted`` and
    ``loss_spans``.

    A record of unknown layout, a null one and text that is not a JSON object have a null
    ``formatted``; the fingerprint, then over all its fields, tells which mapping is missing. A record without turns
    gives an empty text. Other columns are ignored.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, texts, masks = [], [], []
            for value in batch.column(1):
                try:
                    record = json.loads(value.as_py() or "null")
                except ValueError:
                    record = None
                known = isinstance(record, dict)
                turns = canonical_turns(record) if known else None
                text, spans = format_turns(turns) if turns is not None else (None, None)
                prints.append(fingerprint(turn_paths(record) if turns is not None else field_paths(record)) if known else None)
                texts.append(text)
                masks.append(spans and [{"start": s, "end": e} for s, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string()), pa.array(texts, pa.string()), pa.array(masks, pa.list_(span))], ["id", "fingerprint", "formatted", "loss_spans"])

    rows = records.select(F.col(id_column).alias("id"), F.col(record_column).cast("string").alias("record"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, fingerprint string, formatted string, loss_spans {_SPANS}").withColumnRenamed("id", id_column)


def conversation_records(turns: DataFrame) -> DataFrame:
    """One message record per conv_id of ``turns`` (conv_id, turn, role, text), by turn; equal
    turn numbers are ordered by role and text, and nulls come first."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return listed.select("conv_id", F.to_json(F.struct(F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))).alias("record"))


def formatted_digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text alone and its loss
    spans: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars. All but the id
    are null where there is no formatted text."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    digest = lambda text: sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text is None:
                    out.append((conv_id, *[None] * 5))
                    continue
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans or [])
                out.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [[]] * 6, kinds, strict=True)], names)

    return chats.select(F.col("conv_id").cast("long"), "formatted", "loss_spans").mapInArrow(
        work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
