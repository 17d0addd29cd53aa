r"""Turn conversations into token ids with a loss mask, and read them back.

Each turn is encoded on its own and framed by reserved ids that no text can produce:

    [role] text [end]        a known role has an id of its own
    [other] role [:] text [end]

Written as text, a turn is `### Role: text </turn>`. Where a text holds such a control string itself, a backslash
goes before it; backslashes that stand there already are doubled, so that reading back restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts
from ludex.llm.tokens import word_encoder

#: Roles with reserved ids, which follow the tokenizer's vocabulary in this order; then those for other roles and ends.
ROLES = ("system", "user", "assistant", "tool")
OTHER, COLON, END = len(ROLES), len(ROLES) + 1, len(ROLES) + 2
LEARNED = "assistant"
_CONTROL = re.compile(r"(\\*)(### [^\s:]+:|</turn>|<\|[a-z_]+\|>)")
FORMATTED = "conv_id long, turn long, position long, ids binary, loss binary, n_chars long"


def escape(text: str) -> str:
    """Put an odd number of backslashes before every control string, twice as many as there were and one."""
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Return a row for each turn (conv_id, turn, role, text), ordered within its conversation.

    ids are little-endian 4-byte integers, loss has a byte for each: 1 for the assistant's text and the end that
    follows it. position is the number of ids of the conversation before the turn, n_chars the length of the turn
    written as text. Turns with equal numbers are ordered by role and text; a null number comes first; null roles and
    texts are empty. Turns are never gathered, so a conversation may have any number. `tokenizer` is a file of a
    byte-level BPE, which keeps every character.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_texts(ordered, _formatter(tokenizer), FORMATTED)


def _formatter(tokenizer: str) -> Callable:
    def format_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, False)
        base = encoder.tokenizer.get_vocab_size()
        one = lambda i: np.array([base + i], dtype="<u4").tobytes()
        last, position = object(), 0
        for batch in batches:
            roles = batch["role"].to_pylist()
            texts = [escape(t) for t in batch["text"].to_pylist()]
            heads = [one(ROLES.index(r)) if r in ROLES else one(OTHER) + ids + one(COLON) for r, ids in zip(roles, encoder.encode(roles), strict=True)]
            bodies = encoder.encode(texts)
            ids = [h + b + one(END) for h, b in zip(heads, bodies, strict=True)]
            ends = np.cumsum([len(i) // 4 for i in ids])
            # Loss starts after the head of a learned turn and stops after its end: a running sum of +1 and -1.
            steps = np.zeros(ends[-1] + 1 if len(ends) else 1, dtype=np.int8)
            positions = []
            for conv, role, head, i, end in zip(batch["conv_id"].to_pylist(), roles, heads, ids, ends, strict=True):
                if role == LEARNED:
                    steps[end - (len(i) - len(head)) // 4] += 1
                    steps[end] -= 1
                position = position if conv == last else 0
                positions.append(position)
                position += len(i) // 4
                last = conv
            loss = np.cumsum(steps, dtype=np.int8)
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "turn": batch["turn"], "position": pa.array(positions, pa.int64()), "ids": pa.array(ids, pa.binary()),
                "loss": pa.array([loss[e - len(i) // 4 : e].tobytes() for i, e in zip(ids, ends, strict=True)], pa.binary()),
                "n_chars": pa.array([len(f"### {r.capitalize()}: {t} </turn>\n") for r, t in zip(roles, texts, strict=True)], pa.int64()),
            })

    return format_


def read_turn(ids: np.ndarray, loss: np.ndarray, decode: Callable[[list[int]], str], base: int) -> tuple[str, str, str]:
    """The role and text of a formatted turn, and the part of the text that the loss mask covers."""
    start = 1
    role = ROLES[ids[0] - base] if ids[0] - base < len(ROLES) else None
    if role is None:
        start = int(np.argmax(ids == base + COLON)) + 1
        role = decode(ids[1 : start - 1].tolist())
    learned = ids[(loss > 0) & (ids < base)]
    return role, unescape(decode(ids[start:-1].tolist())), unescape(decode(learned.tolist()))


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted turns back and return for each conversation what they hold.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars and
    loss_sha256 (of all text under the loss mask), formatted_chars. Takes the rows as `format_conversations`
    returns them, with the turns of a conversation next to each other.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, False)
        base = encoder.tokenizer.get_vocab_size()
        decode = lambda ids: encoder.tokenizer.decode(ids, skip_special_tokens=False)
        now = None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            done = [(c, n, t.hexdigest(), lc, ls.hexdigest(), f) for c, n, t, lc, ls, f in rows]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["position"] == 0:
                    done += [now] if now else []
                    now = (row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                role, text, learned = read_turn(np.frombuffer(row["ids"], "<u4"), np.frombuffer(row["loss"], np.int8), decode, base)
                now[2].update(f"{role}\n{text}\n".encode())
                now[4].update(learned.encode())
                now = (now[0], now[1] + 1, now[2], now[3] + len(learned), now[4], now[5] + row["n_chars"])
            yield out(done)
        yield out([now] if now else [])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)
