"""Chat formatting: exact round trips, spans that cover the assistant's texts, bounded parts."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsettle.llm import chat

SCHEMA = "note string, conv_id long, turn long, role string, text string, part string"

# Made up for the test: texts full of marks, half marks and backslashes.
TRICKY = st.lists(st.sampled_from(["<", "[", "\\", "|im_end|>", "|im_start|>", "INST]", "/INST]", "s>", "\n", "é", " ok "]), max_size=12).map("".join)


@settings(deadline=None)
@given(TRICKY)
def test_escaping_is_reversible_and_leaves_no_mark(text):
    escaped = chat.escaped(pa.array([text]))[0].as_py()
    assert chat.unescaped(escaped) == text
    assert not any(mark in escaped for mark in ("<|im_end|>", "<|im_start|>", "[INST]", "[/INST]", "</s>", "<s>"))


@settings(deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.just("assistant"), TRICKY), st.one_of(st.none(), TRICKY)), min_size=1, max_size=6))
def test_turns_and_learned_text_come_back(turns):
    roles, texts = zip(*turns, strict=True)
    formatted, loss = chat.assemble(pa.array(roles, pa.string()), pa.array(texts, pa.string()), chat._starts(pa.array([1] * len(turns))))
    assert chat.read_turns(formatted[0].as_py()) == [(role or "", text or "") for role, text in turns]
    spoken = "".join(text or "" for role, text in turns if role == "assistant")
    assert chat.read_learned(formatted[0].as_py(), loss[0].as_py()) == spoken


def test_odd_rows(spark):
    rows = [
        (None, 1, 2, "assistant", "zwei", None), (None, 1, 1, "user", "eins", None), (None, 1, 1, "user", "eins", None),
        (None, 1, None, None, None, None), (None, None, 1, "user", "no conversation", None), (None, 2, 1, "assistant", "", None),
    ]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert chat.read_turns(found[1].formatted) == [("", ""), ("user", "eins"), ("user", "eins"), ("assistant", "zwei")]
    assert chat.read_turns(found[None].formatted) == [("user", "no conversation")]
    assert chat.read_learned(found[2].formatted, found[2].loss) == ""
    empty = chat.checksums(chat.format_conversations(spark.createDataFrame([], SCHEMA)))
    assert empty.columns[0] == "conv_id" and empty.collect() == []


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_long_conversations_continue_in_parts(monkeypatch, batch_rows):
    monkeypatch.setattr(chat, "PART_BYTES", 500)
    turns = [(c, "assistant" if k % 2 else "user", f"turn {k} of {c} " * 5) for c, n in ((1, 3), (2, 60), (3, 1)) for k in range(n)]
    batches = [
        pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*turns[k : k + batch_rows], strict=True)], names=["conv_id", "role", "text"])
        for k in range(0, len(turns), batch_rows)
    ]
    parts = list(chat._format(iter(batches)))
    numbers = [(r["conv_id"], r["part"]) for part in parts for r in part.to_pylist()]
    assert len(set(numbers)) == len(numbers) and numbers == sorted(numbers)
    assert (max(p for c, p in numbers if c == 2) > 0) == (batch_rows < 1000)
    rows = [r for batch in chat._digest(iter(parts)) for r in batch.to_pylist()]
    assert [r["n_turns"] for r in rows] == [3, 60, 1]
    whole = "".join(f"{role}\n{text}\n" for c, role, text in turns if c == 2)
    assert rows[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
