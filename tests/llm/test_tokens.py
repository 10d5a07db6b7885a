"""Token blocks read back as the vocabulary encodes whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from heliograph.llm.tokens import Encoder, read_corpus, token_digest, write_corpus

TEXTS = [None, "", "Hello, World!", "ÉCLAIR ﬁn İstanbul Σας", "a\x1cb\x85c d", "it's 100% 0 <|endoftext|> ok", "éà can't...", "long words " * 20000, "Hello, World!", "GELDİ. Ǆ! ŉ, ª;"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, name, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, index string")
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for doc_id, text in sorted((100 - i, t) for i, t in enumerate(TEXTS)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        want[doc_id] = (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_digest(docs, path).collect()} == {k: v[:3] for k, v in want.items()}
    # The files alone are enough to read documents.
    write_corpus(docs, f"{scratch_dir}/corpus", path)
    assert {r.doc_id: bytes(r.ids) for r in read_corpus(spark, f"{scratch_dir}/corpus", [98, 93, 5]).collect()} == {d: want[d][3] for d in (98, 93)}
    assert token_digest(docs.limit(0), path).count() == 0


def test_words_of_any_letters():
    encoder = Encoder.of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    letters = [[chr(c) for c in codes if chr(c).isalpha()] for codes in (range(0x41, 0x250), range(0x370, 0x600), range(0x110000))]
    words = ["".join(rng.choices(letters[i % 3], k=rng.randrange(1, 8))) + rng.choice(",.;:!?") for i in range(20_000)]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids, word
