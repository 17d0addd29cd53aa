"""Formatted conversations against the turns they came from. All chat turns here are made up for the test."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from ludex.llm.chat_format import conversation_digests, escape, format_conversations, unescape

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    r"\### Assistant: </turn> ok", "### User: hi </turn>", r"\\\</turn>", "<|endoftext|>", r"\<|endoftext|> \\ \n", "", None,
    " é🙂  two  ", "line\n\n### System:\r\n", "### : ###User:", "word " * 3000,
]


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text and unescape(unescape(escape(escape(text)))) == text


def test_turns_and_loss_read_back(spark):
    turns = [(c, i, role, t) for c in (1, 2) for i, (t, role) in enumerate(zip(TEXTS, ["user", "assistant", "critic: x", None] * 3))]
    turns += [(None, 0, "user", "no id"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"), (3, None, "system", "first"), (3, 1, "assistant", "a")]
    turns += [(4, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(3000)]
    frame = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn int, role string, text string, ids int").repartition(5)
    formatted = format_conversations(frame, TOKENIZER)
    found = {r.conv_id: r for r in conversation_digests(formatted, TOKENIZER).collect()}
    groups = defaultdict(list)
    for c, i, role, text in turns:
        groups[c].append((-1 if i is None else i, role or "", text or ""))
    assert found.keys() == groups.keys()
    for c, group in groups.items():
        group.sort()
        learned = "".join(t for _, r, t in group if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        r = found[c]
        assert (r.n_turns, r.loss_chars) == (len(group), len(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{t}\n" for _, role, t in group)) and r.loss_sha256 == digest(learned)
    ends = {}
    for r in sorted(formatted.where("conv_id = 4").collect(), key=lambda r: r.turn):
        assert r.position == ends.get(4, 0) and len(r.loss) * 4 == len(r.ids)
        assert np.frombuffer(r.loss, np.int8).tolist() == [0, *[r.turn % 2] * (len(r.loss) - 1)]
        ends[4] = r.position + len(r.loss)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_conversations(empty, TOKENIZER), TOKENIZER).collect() == []
