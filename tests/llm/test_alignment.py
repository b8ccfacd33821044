import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from proglens.llm import alignment
from tests.llm.corpus import SCHEMA, documents

# Special strings, characters that the piece tokenizer writes differently, endless runs and a text of several pieces: made up.
ODD = ["<s> <|endoftext|> <unk>", "a▁b", " leading  and trailing ", "\n\n x\t\r\n y", "x" * 3000, " " * 6000 + "z", "    a",
       "<0x41> A", "é é 漢字 🙂", "word and " * 60_000,
       "word and " * 60_000 + "a▁b", "a▁b " + "word and " * 60_000]
ROWS = documents(n=60) + [(1000 + i, t, "en", "a", len(t)) for i, t in enumerate(ODD)]


def _files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _expected(rows):
    """Every text tokenized as a whole, tokens paired by walking over both sides."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_side, b_side = Tokenizer.from_file(_files()[0]), SentencePieceProcessor(model_file=_files()[1])
    a_side.encode_special_tokens = True
    byte = alignment._byte_level()
    a_bytes = {i: bytes(byte[c] for c in t) for t, i in a_side.get_vocab().items() if all(c in byte for c in t)}

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    links, out, counts, top = {}, {}, Counter(), defaultdict(int)
    for key, text, *_ in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not text or b"".join(map(b_bytes, b)) != (" " + text).encode():
            a = b = []
        groups, own, i, j, a_end, b_end = [], [], 0, 0, 0, 0
        start = (0, 0)
        while i < len(a) and j < len(b):
            own.append((a[i], b[j]))
            next_a, next_b = a_end + len(a_bytes[a[i]]), b_end + len(b_bytes(b[j]))
            if next_a <= next_b:
                i, a_end = i + 1, next_a
            if next_b <= next_a:
                j, b_end = j + 1, next_b
            if a_end == b_end:
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                start = i, j
        links[key], out[key] = own, (len(a), len(b), len(groups), ";".join(groups))
        counts.update(set(own))
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    return {k: (*v[:3], len(links[k]), sum(counts[p] == top[p[0]] for p in links[k]), sum(counts[p] for p in links[k]), v[3])
            for k, v in out.items()}


def test_cuts_are_the_common_ends():
    rnd = random.Random(3)
    for _ in range(500):
        a, b = (np.array([*sorted(rnd.sample(range(60), rnd.randint(0, 50))), 60]) for _ in range(2))
        assert (alignment.shared_cuts(a, b) == np.isin(a, b)).all()
    assert not len(alignment.shared_cuts(np.zeros(0, int), np.zeros(0, int)))


@pytest.mark.parametrize("frequent", [8, alignment.FREQUENT])
def test_alignment_equals_whole_texts_side_by_side(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)   # with few frequent pairs most links are joined
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumnRenamed("lang", "n_a").repartition(4)
    found = alignment.align_tokenizers(docs, *_files()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected(ROWS)
    if frequent == 8:
        digests = alignment.align_tokenizers(docs, *_files(), digest=True).collect()
        assert {r.doc_id: r.groups for r in digests} == \
            {r.doc_id: hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in found}


def test_other_byte_level_files_take_the_slower_library():
    definition = {"model": {"type": "BPE", "vocab": {}, "merges": []}, "normalizer": {"type": "Lowercase"}, "added_tokens": []}
    assert alignment._ranks(definition) is None


def test_no_texts(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *_files()).count() == 0
