"""Turn chat records of many layouts into one training format.

A record's layout is told from the hash of its nested field paths, such as
``messages[].role``. The hash selects a declarative mapping that says where the
turns are. Turns are then written in one template whose marks cannot occur
inside a text: texts are escaped, and reading the template back gives them
unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
UNMAPPED = "unmapped"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are: fields with a fixed role, or a list of turns.

    ``fields`` maps a role to the fields whose texts make its turn, in order.
    ``turns`` names a list field (empty for the record itself), ``role`` and
    ``text`` the fields of its items. ``optional`` fields may be missing.
    """

    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    turns: str | None = None
    role: str = ""
    text: str = ""
    optional: frozenset[str] = frozenset()

    def paths(self) -> set[str]:
        if self.turns is None:
            return {f for _, names in self.fields for f in names}
        at = f"{self.turns}[]." if self.turns else ""
        return {at + self.role, at + self.text} | set(self.optional)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns is None:
            found = [(role, [record.get(n) for n in names]) for role, names in self.fields]
            return [(role, "\n\n".join(map(_text, filter(None, texts)))) for role, texts in found if role != "system" or any(texts)]
        items = record[self.turns] if self.turns else [record]
        opening = [("system", _text(record["system"]))] if "system" in self.optional and record.get("system") else []
        return opening + [(ROLES.get(i.get(self.role), _text(i.get(self.role))), _text(i.get(self.text))) for i in items if isinstance(i, dict)]


def _text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


_SYSTEM = frozenset({"system"})
LAYOUTS = [
    Layout(turns="", role="role", text="text"),
    Layout(turns="", role="role", text="content"),
    Layout(turns="messages", role="role", text="content", optional=_SYSTEM),
    Layout(turns="conversations", role="from", text="value", optional=_SYSTEM),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=_SYSTEM),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=_SYSTEM),
    Layout((("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))), optional=_SYSTEM),
    Layout((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=_SYSTEM | {"input"}),
]
_KNOWN_PATHS = frozenset(p for layout in LAYOUTS for p in layout.paths())


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all fields in a nested value; items of a list share the path ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)} or {at}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")} or {at}
    return {at}


def fingerprint(paths: set[str]) -> str:
    """Hash of those field paths that any layout knows, so that further fields do not change it."""
    return hashlib.sha256("\n".join(sorted(paths & _KNOWN_PATHS)).encode()).hexdigest()


BY_FINGERPRINT = {
    fingerprint(layout.paths() - set(missing)): layout
    for layout in LAYOUTS
    for n in range(len(layout.optional) + 1)
    for missing in combinations(sorted(layout.optional), n)
}


def turns_of(record: str | None) -> list[tuple[str, str]]:
    """Role and text of each turn of a JSON record; a record of unknown layout is one turn that holds it whole."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return [(UNMAPPED, record or "")]
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
    return layout.read(value) if layout else [(UNMAPPED, record)]


def _turns(records: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.array([[dict(role=r, text=t) for r, t in turns_of(x.as_py())] for x in records], kind)


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns of chat records in any known layout.

    ``records`` has ``conv_id``, ``turn`` (order of the conversation's records)
    and ``record`` (JSON). Returns ``conv_id``, ``turn``, ``part`` (position in
    the record), ``role`` and ``text``. Nothing is dropped: see
    :func:`turns_of` for records that fit no layout.
    """
    turns = F.arrow_udf(_turns, "array<struct<role:string,text:string>>")
    return records.select("conv_id", "turn", F.posexplode(turns("record")).alias("part", "one")).select(
        "conv_id", "turn", "part", "one.role", "one.text"
    )


def _escaped(text: Column) -> Column:
    """Break every control string, and escape the escape sign."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "(?<=#)#", r"\\#")
    return F.regexp_replace(text, "</", r"<\\/")


_TURN = re.compile(r"### ((?:\\.|[^:\\])*): (.*?)</turn>\n", re.S)


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's formatted text, and where in it the loss applies.

    The text of a conversation is that of its turns in order. ``loss_start``
    and ``loss_end`` are character positions around an assistant's text; they
    are equal in other turns. Null roles and texts count as empty.
    """
    role = F.regexp_replace(_escaped(F.coalesce("role", F.lit(""))), ":", r"\\:")
    text = _escaped(F.coalesce("text", F.lit("")))
    start = F.length(role) + 6
    end = F.when(F.col("role") == "assistant", start + F.length(text)).otherwise(start)
    return turns.withColumns(
        {"formatted": F.concat(F.lit("### "), role, F.lit(": "), text, F.lit("</turn>\n")), "loss_start": start, "loss_end": end}
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose turns come one after the other; no conversation is held whole."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, n, turns, loss, loss_chars, chars = None, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
    for batch in batches:
        done = []
        for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if n and conv != current:
                done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                n, turns, loss, loss_chars, chars = 0, hashlib.sha256(), hashlib.sha256(), 0, 0
            current = conv
            for role, said in _TURN.findall(text):
                n += 1
                turns.update(f"{_plain(role)}\n{_plain(said)}\n".encode())
            masked = _plain(text[start:end])
            loss.update(masked.encode())
            loss_chars += len(masked)
            chars += len(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if n:
        last = (current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(last, kinds)], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each by what can be read back from the formatted text.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row
    per turn; turns without a number come first, equal numbers are ordered by
    role and text, and repeated rows count as often as they occur. A digest
    covers the whole conversation in order, so the turns of one conversation
    pass through one task, as a stream.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    ordered = format_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "part")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
