"""Turn conversations into marked-up training text, with the parts to learn from, and back.

The texts of a whole batch of turns are laid out at once. Lengths of all marks, roles and texts
add up to their places in the result, and each kind of segment is copied there in one step, into
a single buffer that Arrow then reads as the finished strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# A turn is its role and its text between these marks.
START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: Strings that tokenizers or other templates treat as marks: "<" or "[" and one of these.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
#: Only what such roles say is learned.
LEARNED_ROLE = "assistant"
#: A conversation of more bytes goes on in further parts.
PART_BYTES = 1 << 24
#: Bytes copied at a time, which bounds the list of their places.
_COPY_BYTES = 1 << 20


def escaped(texts: pa.Array) -> pa.Array:
    """The texts with one more backslash inside each control string, however many it has."""
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescaped(text: str) -> str:
    """The text that ``escaped`` made this from."""
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def _escaped_roles(roles: pa.Array) -> pa.Array:
    """Roles end with the line, so line feeds in them are written as a backslash and ``n``."""
    return escaped(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(text))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends."""
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _scatter(out: np.ndarray, data: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> None:
    """Copy each text in ``data`` to its place."""
    shift = places - bounds[:-1]
    for a in range(0, len(data), _COPY_BYTES):
        b = min(a + _COPY_BYTES, len(data))
        lengths = np.diff(np.clip(bounds, a, b))
        out[np.arange(a, b) + np.repeat(shift, lengths)] = data[a:b]


def _mark(out: np.ndarray, mark: bytes, places: np.ndarray) -> None:
    out[places[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The conversations that start at the turns ``firsts``, and their learned spans in bytes."""
    learned = pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
    role_bytes, role_bounds = _bytes(_escaped_roles(pc.fill_null(roles, "")))
    text_bytes, text_bounds = _bytes(escaped(pc.fill_null(texts, "")))
    role_sizes, text_sizes = np.diff(role_bounds), np.diff(text_bounds)
    ends = np.cumsum(role_sizes + text_sizes + len(START) + len(BREAK) + len(END))
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    role_at = starts + len(START)
    text_at = role_at + role_sizes + len(BREAK)
    text_end = text_at + text_sizes
    out = np.empty(int(ends[-1]), np.uint8)
    _mark(out, START, starts)
    _scatter(out, role_bytes, role_bounds, role_at)
    _mark(out, BREAK, text_at - len(BREAK))
    _scatter(out, text_bytes, text_bounds, text_at)
    _mark(out, END, text_end)

    bounds = np.append(starts[firsts], ends[-1])
    formatted = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))
    rows = np.flatnonzero(learned)
    conversation = np.searchsorted(firsts, rows, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((at[rows] - bounds[conversation]).astype(np.int32)) for at in (text_at, text_end)], names=["start", "end"]
    )
    return formatted, pa.ListArray.from_arrays(np.searchsorted(rows, np.append(firsts, len(starts))).astype(np.int32), spans)


def _starts(ids: pa.Array) -> np.ndarray:
    """Where another conversation starts in sorted ids; null is an id too."""
    values, nulls = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), pc.is_null(ids).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]) | (nulls[1:] != nulls[:-1]))))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, part = None, -1  # the conversation that the last batch left unfinished, and its last part

    def finished(rows: pa.RecordBatch, goes_on: bool) -> pa.RecordBatch:
        nonlocal open_id, part
        firsts = _starts(rows["conv_id"])
        parts = np.zeros(len(firsts), np.int32)
        if part >= 0 and rows["conv_id"][0] == open_id:
            parts[0] = part + 1
        open_id, part = rows["conv_id"][-1], int(parts[-1]) if goes_on else -1
        formatted, loss = assemble(rows["role"], rows["text"], firsts)
        return pa.RecordBatch.from_arrays(
            [rows["conv_id"].take(pa.array(firsts)), pa.array(parts), formatted, loss], names=["conv_id", "part", "formatted", "loss"]
        )

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        last = int(_starts(batch["conv_id"])[-1])
        if last:
            yield finished(batch.slice(0, last), False)
        held = batch.slice(last)
        if held.nbytes > PART_BYTES:
            yield finished(held, True)
            held = None
    if held is not None:
        yield finished(held, False)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, part, formatted, loss`` for the conversations in ``turns(conv_id, turn, role, text)``.

    ``formatted`` holds the turns in order, each between marks; control strings inside texts are
    escaped. ``loss`` lists the spans to learn from, in UTF-8 bytes: the assistant's texts
    without marks. Null roles and texts count as empty; a null turn comes first; equal turns are
    ordered by role and text, and repeated ones stay; turns without a conv_id form one
    conversation. A conversation of more than ``PART_BYTES`` continues in the rows that follow
    it, numbered by ``part``, so that none has to fit into memory.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _format, f"conv_id {id_type}, part int, formatted string, loss array<struct<start int, end int>>"
    )


_TURN = re.compile(re.escape(START.decode()) + r"([^\n]*)\n(.*?)" + re.escape(END.decode()), re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted conversation."""
    return [(_role(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def read_learned(formatted: str, loss: list[dict[str, int]]) -> str:
    """All text that the spans in ``loss`` cover."""
    data = formatted.encode("utf-8", "surrogatepass")
    return "".join(unescaped(data[span["start"] : span["end"]].decode("utf-8", "surrogatepass")) for span in loss)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    state, id_type = None, pa.int64()
    for batch in batches:
        rows, id_type = [], batch["conv_id"].type
        for conv_id, part, formatted, loss in zip(*[batch[k].to_pylist() for k in ("conv_id", "part", "formatted", "loss")], strict=True):
            if not part:
                if state:
                    rows.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns, learned = read_turns(formatted), read_learned(formatted, loss)
            state[1] += len(turns)
            state[2].update("".join(f"{role}\n{text}\n" for role, text in turns).encode("utf-8", "surrogatepass"))
            state[3] += len(learned)
            state[4].update(learned.encode("utf-8", "surrogatepass"))
            state[5] += len(formatted)
        if rows:
            yield batch_of(rows, id_type)
    if state:
        yield batch_of([(state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])], id_type)


def checksums(formatted: DataFrame) -> DataFrame:
    """What each conversation says when read back from ``format_conversations``' result.

    ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars, loss_sha256`` (of the learned text alone) and ``formatted_chars``. Lengths are
    in code points. Parts of a conversation must follow each other as they were formatted.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        _digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
