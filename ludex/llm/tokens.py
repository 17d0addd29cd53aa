"""Token ids of many texts, by encoding each distinct word once."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

#: New words after which a Python worker forgets those that it met neither among them nor among as many before.
REMEMBERED_WORDS = 300_000
#: A cut before a space that something visible follows never parts a token of the tokenizers read here.
_CUT = re.compile(r" (?=\S)")
_ODD = re.compile(r" \s| \Z")
#: Any of these that is a single token parts the words that are encoded in one go.
_MARKS = "§¶©®™•£€"

#: How tokenizers part a word of ASCII signs without an apostrophe: the words it holds for, what stands for the space
#: before a word, and the pieces, which never share a token.
_PARTINGS = [
    (re.compile(r"[!-&(-~]+"), "Ġ", r"Ġ?(?:[A-Za-z]+|[0-9]+|[!-/:-@\[-`{-~]+)"),
    (re.compile(r"[!-&(-~\t\n\r]+"), "", r"[A-Za-z]+|[0-9]|[!-/:-@\[-`{-~]+"),
]
_SAMPLE = [*"aZ7-", "Abc", "WORD.", "(x)", "a1b22,333;d", "$$$w&&&", "e-mail@host.org", "_a_", "x=[1]{2}~`^|<3>"]


def _parts(words: list[str], size: int = 500) -> list[list[str]]:
    return [words[i : i + size] for i in range(0, len(words), size)]


def _strings(array: pa.Array) -> list[str]:
    """As `to_pylist`, ten times as fast."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _joined(ids: list[bytes], places: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The ids at these places in a row, cut before the places with these numbers."""
    taken = pa.array(ids, pa.large_binary()).take(pa.array(places))
    ends = np.frombuffer(taken.buffers()[1], dtype=np.int64)[cuts].tolist()
    joined = taken.buffers()[2].to_pybytes() if ends[-1] else b""
    return [joined[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class _Memory:
    """Remembers what `encode` makes of distinct strings that come again and again."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def ids(self, strings: list[str]) -> list[bytes]:
        if len(self.recent) > REMEMBERED_WORDS:
            self.earlier, self.recent = self.recent, {}
        recent, earlier = self.recent, self.earlier
        ids = list(map(recent.get, strings))
        new = []
        for i in [i for i, known in enumerate(ids) if known is None]:
            if (known := earlier.get(strings[i])) is None:
                new.append(i)
            else:
                ids[i] = recent[strings[i]] = known
        for i, found in zip(new, self.encode([strings[i] for i in new]), strict=True):
            ids[i] = recent[strings[i]] = found
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer file whose tokens never span the start of a word.

    That holds for byte-level BPE, whose pre-tokenizer joins one space to the word after it, and for BPE
    that drops white space. The ids equal those of encoding each text as a whole. The names of special tokens in a
    text become these tokens, or ordinary text if `special_tokens` is false.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        ids = {m: self.tokenizer.encode(f" {m}", add_special_tokens=False).ids for m in _MARKS}
        self.mark = next(((m, i[0]) for m, i in ids.items() if len(i) == 1), None)
        self.parting = self._parting()
        vocabulary = self.tokenizer.get_vocab()
        #: Tokens that begin with the space before a word, if the tokenizer keeps it.
        self.begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.begins[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True
        self.names = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_space = _Memory(self._words)
        self.pieces = _Memory(self._pieces)

    def _parting(self) -> tuple | None:
        """Which of the known ways this tokenizer parts words, if any, with a tokenizer that takes ready pieces."""
        if self.tokenizer.pre_tokenizer is None:
            return None
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        lower = normal("AZ") == "az"
        pieces = Tokenizer(self.tokenizer.model)
        pieces.pre_tokenizer = CharDelimiterSplit(" ")
        marks = {m: pieces.encode(m).ids for m in _MARKS}
        mark = next(((m, i[0]) for m, i in marks.items() if len(i) == 1), None)
        for fits, space, piece in _PARTINGS:
            found = [[t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(" " + w))] for w in _SAMPLE]
            if mark and found == [re.findall(piece, space + (w.lower() if lower else w)) for w in _SAMPLE]:
                return fits.fullmatch, space, re.compile(f"{piece}|{mark[0]}").findall, lower, pieces, *mark
        return None

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space. Encoding many at once saves the cost of single calls."""
        found: dict[str, bytes] = {}
        left = words
        if self.parting:
            fits, space, *_ = self.parting
            simple = [w for w in words if fits(w)]
            text = "\n".join(simple).lower()
            if any(name in text for name in self.names):
                simple = [w for w in simple if not any(name in w.lower() for name in self.names)]
            found.update(zip(simple, self._from_pieces(simple), strict=True))
            if space:
                parts = _parts([w for w in words if w not in found and " " not in w])
                self._from_begins(parts, self._plain([" " + " ".join(p) for p in parts]), found)
            left = [w for w in words if w not in found]
        alone = [w for w in left if self.mark is None or self.mark[0] in w]
        found.update(zip(alone, self._plain([" " + w for w in alone]), strict=True))
        parts = _parts([w for w in left if w not in found] if alone else left)
        mark, mark_id = self.mark or (None, None)
        self._between_marks(parts, self._plain(["".join(f" {w} {mark}" for w in p) for p in parts]), mark_id, found)
        return [found[w] for w in words]

    def _from_pieces(self, words: list[str]) -> list[bytes]:
        """The ids of words that fit the known way of parting. Many words share pieces, so each piece is encoded once."""
        if not words:
            return []
        _, space, parted, lower, _, mark, _ = self.parting
        text = space + f"{mark}{space}".join(words) + mark
        coded = pa.array(parted(text.lower() if lower else text), pa.large_string()).dictionary_encode()
        pieces, places = _strings(coded.dictionary), coded.indices.to_numpy()
        between = pieces.index(mark)
        ids = self.pieces.ids(pieces[:between] + pieces[between + 1 :])
        ids.insert(between, b"")
        return _joined(ids, places, np.append(0, np.flatnonzero(places == between)))

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece."""
        *_, tokenizer, mark, mark_id = self.parting
        found: dict[str, bytes] = {}
        parts = _parts(pieces)
        self._between_marks(parts, self._plain([f" {mark} ".join([*p, ""]) for p in parts], tokenizer), mark_id, found)
        return [found[p] for p in pieces]

    @staticmethod
    def _between_marks(parts: list[list[str]], encoded: list[bytes], mark_id: int | None, found: dict[str, bytes]) -> None:
        for part, ids in zip(parts, encoded, strict=True):
            at = 0
            for w, end in zip(part, (4 * np.flatnonzero(np.frombuffer(ids, dtype="<u4") == mark_id)).tolist(), strict=True):
                found[w] = ids[at:end]
                at = end + 4

    def _from_begins(self, parts: list[list[str]], encoded: list[bytes], found: dict[str, bytes]) -> None:
        """Part the ids where a token begins with a space: at most once for a word, so as many as words means once each."""
        for part, ids in zip(parts, encoded, strict=True):
            starts = (4 * np.flatnonzero(self.begins[np.frombuffer(ids, dtype="<u4")])).tolist()
            if len(starts) == len(part):
                found.update((w, ids[a:b]) for w, a, b in zip(part, starts, [*starts[1:], len(ids)], strict=True))

    def _plain(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        odd = {i: _CUT.split(t) for i, t in enumerate(texts) if _ODD.search(t)}
        split = pc.split_pattern(pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.large_string()), " ")
        if odd:
            rows = [pa.array([odd[i]], split.type) if i in odd else split.slice(i, 1) for i in range(len(texts))]
            split = pa.concat_arrays(rows)
        firsts = split.offsets.to_numpy()
        flat = split.values
        coded = flat.dictionary_encode()
        heads = self._plain(_strings(flat.take(pa.array(firsts[:-1]))))
        # the first word has no space before it, so it has ids of its own
        places = coded.indices.to_numpy().copy()
        places[firsts[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        return _joined(self.after_space.ids(_strings(coded.dictionary)) + heads, places, firsts)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, special_tokens: bool = True) -> WordEncoder:
    """The encoder of a file; tasks that run in one Python worker share it."""
    return WordEncoder(path, special_tokens)
