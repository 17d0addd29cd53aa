"""Token files and packing against encoding each text on its own."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludex.config import new_run_dir
from ludex.llm.packing import differencing, pack_documents, windows_within
from ludex.llm.token_files import BLOCK, read_token_files, write_token_files
from ludex.llm.tokens import WordEncoder

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    " a", "a  b ", "a   b ", "  ", "\n", "a\n b", "a \nb", "it's 'll x's", "é ́a", " \x1c a", "a \x85b", "a\xa0 b",
    "<|endoftext|> x", "", "12 345!! ?", "日本 語  テ", "a § b ©c § © ® £", "Σ ΑΣ. ß İ", None, "x" * 5000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark):
    rng = random.Random(3)
    rows = [(i * 37 % 1000, " ".join(rng.choice("the of and Zebra stone, 17 (x)".split()) for _ in range(rng.randrange(900)))) for i in range(150)]
    rows += [(2000 + i, t) for i, t in enumerate(TEXTS)] + [(5, "long " * 90_000), (None, "no id"), (2001, "same id"), rows[0]]
    return rows, spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(6)


@pytest.mark.parametrize("name", FILES)
def test_encoding_by_words_equals_encoding_whole_texts(name):
    texts = [t or "" for t in TEXTS]
    found = WordEncoder(path(name)).encode(texts)
    whole = Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in whole]


@pytest.mark.parametrize("special_tokens", [True, False])
@pytest.mark.parametrize("name", FILES)
def test_words_in_ready_pieces_have_the_same_ids(name, special_tokens):
    rng = random.Random(7)
    signs = ["a", "B", "the", "Zeb", "ing", "1", "23", ".", ",", "$$", "'s", "'", "-", "_", "(", "\n", "\t", "\r", "\x0b", "\x01", "\x7f", "§", "é", "Ġ", "<|endoftext|>", "Ā", "ā", "ç", "À", "ÿ", "×", "e\u0301", "\nx"]
    texts = [" ".join("".join(rng.choices(signs, k=rng.randrange(1, 5))) for _ in range(40)) for _ in range(300)]
    encoder = WordEncoder(path(name), special_tokens)
    assert encoder.parting is not None
    whole = Tokenizer.from_file(path(name))
    whole.encode_special_tokens = not special_tokens
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(f, "<u4").tolist() for f in encoder.encode(texts)] == expected
    assert [np.frombuffer(f, "<u4").tolist() for f in encoder.encode(texts[::-1])] == expected[::-1]
    assert encoder.encode([]) == []


@pytest.mark.parametrize("name", FILES)
def test_a_piece_that_many_words_share_is_encoded_once(name, monkeypatch):
    encoder, encoded = WordEncoder(path(name)), []
    plain = encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda texts, *rest: encoded.extend(texts) or plain(texts, *rest))
    words = [f"{a}zebra{b}stone" for a in "-+(=$" for b in ".,:;!?"]
    encoder.encode(["first " + " ".join(words)])
    encoder.encode(["first " + " ".join(w + "(zebra" for w in words)])
    assert sum(text.count("zebra") for text in encoded) <= 2


def test_token_files_round_trip(spark):
    rows, docs = documents(spark)
    folder = new_run_dir(spark, "test-token-files")
    write_token_files(docs, folder, path(FILES[0]))
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path(FILES[0]))
    ids = {(i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in rows}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found} == ids
    assert len(found) == len(rows) and [r.doc_id or -1 for r in found] == sorted(i or -1 for i, _ in rows)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert max(r.n_tokens for r in found) > BLOCK


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = new_run_dir(spark, "test-token-files")
    write_token_files(empty, folder, path(FILES[0]))
    assert read_token_files(spark, folder).collect() == []
    assert pack_documents(empty, path(FILES[1])).collect() == []


def test_packing_places_each_id_once_without_gaps(spark):
    rows, docs = documents(spark)
    found = pack_documents(docs.coalesce(2), path(FILES[1])).collect()
    tokenizer = Tokenizer.from_file(path(FILES[1]))
    expected = sorted((i or -1, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for i, t in rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id or -1, r.start].append(np.frombuffer(r.ids, "<u4").tolist())
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    assert sum(len(i) - 1 for i in expected) == sum(r.length for r in found)
    unique = {i for i, n in ((i, sum(e[0] == i for e in expected)) for i in {e[0] for e in expected}) if n == 1}
    for i, *ids in expected:
        if i in unique:
            assert sum((p[0] for (d, _), p in sorted(pieces.items()) if d == i), []) == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(r.length for r in found) > 0.93 * 1024 * len(sequences)


def test_differencing():
    assert sorted(map(sorted, differencing([4, 5, 6, 7, 8], 2))) in ([[0, 1, 3], [2, 4]], [[0, 3, 1], [2, 4]], [[0, 2, 1], [3, 4]], [[0, 1, 2], [3, 4]], [[0, 4], [1, 2, 3]])
    rng = random.Random(1)
    lengths = [rng.randrange(1, 100) for _ in range(400)]
    found = differencing(lengths, 20)
    sums = [sum(lengths[i] for i in w) for w in found]
    assert sorted(i for w in found for i in w) == list(range(400)) and max(sums) - min(sums) <= 2
    assert windows_within([], 10) == [] and len(windows_within([10, 10, 10], 10)) == 3 and len(windows_within([6, 6, 6], 10)) == 3
