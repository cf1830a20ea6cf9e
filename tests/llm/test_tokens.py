"""Encoding against the sentencepiece library with the same pieces, round trips, and count-only agreement."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from hoopflow.llm import pieces, token_counts, tokenizer
from hoopflow.llm.text import Block


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def field(number, kind, payload):
    def varint(n):
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    body = varint(payload) if kind == 0 else payload if kind == 5 else varint(len(payload)) + payload
    return varint(number << 3 | kind) + body


@pytest.fixture(scope="module")
def library(vocabulary):
    """The library's unigram segmentation with the vocabulary's pieces and scores."""
    import struct
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = list(pieces._fields(file.read()))
    score = dict(zip(vocabulary.ids.tolist(), vocabulary.scores))
    out, i = b"", 0
    for number, value in model:
        if number == 1:
            row = dict(pieces._fields(value))
            out += field(1, 2, field(1, 2, row[1]) + field(2, 5, struct.pack("<f", score.get(i, 0.0)))
                         + field(3, 0, row.get(3, 1)))
            i += 1
        elif number == 2:
            out += field(2, 2, b"".join(field(k, 0 if isinstance(v, int) else 5 if k in (4, 10) else 2, v)
                                        for k, v in pieces._fields(value) if k in (35, 40, 41, 42, 43, 24))
                         + field(3, 0, 1))
        elif number == 3:
            out += field(3, 2, value)
    return sentencepiece.SentencePieceProcessor(model_proto=out)


ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b   c", "\n", "a\n\nb", "\t x", "é ñ ü", "漢字かな交じり文", "😀👩‍👩‍👧 x", "▁", "a▁b",
       "<s> </s> <unk> <0x41>", "\x00\x01", "supercalifragilistic" * 20, "1234 5678.90", "x" * 3000, "́a b", "the " * 5000]


def random_texts(n):
    rng = random.Random(3)
    words = ["the", "of", "Information", "tokenization", "straße", "élève", "niño", "漢", "ing", "!!", "==", "don't", "\n", "😀"]
    return ["".join(rng.choice([" ", " ", "  ", ""]) + (rng.choice(words) if rng.random() < 0.5 else "".join(
        rng.choices("aeioubcdlnrst", k=rng.randint(1, 12)))) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_ids_equal_the_library(vocabulary, library):
    texts = [t for t in ODD if t is not None and "▁" not in t] + random_texts(800)
    encoder = tokenizer.Encoder(vocabulary)
    assert encoder.encode(pa.array(texts, pa.large_string())).to_pylist() == library.encode(texts)
    assert encoder.encode(pa.array(texts[::-1], pa.large_string())).to_pylist() == library.encode(texts[::-1])


def test_decoding_restores_every_text(spark, vocabulary):
    texts = ODD + random_texts(100)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, N_tokens int")
    found = tokenizer.decode(tokenizer.encode(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in enumerate(texts)}
    assert all(len(r.token_ids) == r.n_tokens for r in found)
    assert all(r.restored for r in tokenizer.tokenize(docs).collect())


def test_one_python_step_encodes_and_decodes(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert tokenizer.tokenize(docs)._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_counts_equal_encoded_lengths(vocabulary):
    texts = pa.array([t or "" for t in ODD] + random_texts(500), pa.large_string())
    lengths = [len(x) for x in tokenizer.Encoder(vocabulary).encode(texts).to_pylist()]
    assert token_counts.PieceCounter(vocabulary).count(Block(texts)).tolist() == lengths


def test_empty_table_and_unknown_ids(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenizer.tokenize(docs).collect() == []
    assert token_counts.count_tokens(docs, vocabulary).collect() == []
    ids = spark.createDataFrame([(1, [99999999, -1]), (2, None)], "id long, token_ids array<int>")
    assert [r.decoded for r in tokenizer.decode(ids, vocabulary).collect()] == ["", ""]


@pytest.fixture(scope="module")
def chinese():
    """A made-up vocabulary of single Chinese characters and of words of two and three."""
    rng = random.Random(1)
    characters = [chr(0x4E00 + i) for i in range(300)]
    words = sorted({*characters, *("".join(rng.choices(characters, k=rng.choice([2, 3]))) for _ in range(3000))})
    scores = np.array([pieces.zipf_score(rng.randrange(4000)) for _ in words])
    return pieces.Vocabulary([w.encode() for w in words], np.arange(256, 256 + len(words), dtype=np.int32), scores,
                             np.arange(256, dtype=np.int32))


def plain_ids(text, vocabulary):
    """The best segmentation, one character after the other."""
    known = {p.decode(): (s, [int(i)]) for p, s, i in zip(vocabulary.pieces, vocabulary.scores, vocabulary.ids)}
    best = [(0.0, 0, [])]
    for end in range(1, len(text) + 1):
        options = []
        for size in (3, 2, 1):
            lone = (vocabulary.unknown_score, vocabulary.byte_ids[list(text[end - 1].encode())].tolist()) if size == 1 else None
            score, ids = known.get(text[end - size:end], lone) or (None, None) if size <= end else (None, None)
            if score is not None:
                options.append((best[end - size][0] + score, size, ids))
        best.append(max(options, key=lambda o: o[:2]))
    out, end = [], len(text)
    while end:
        out.append(best[end][2])
        end -= best[end][1]
    return [i for ids in reversed(out) for i in ids]


def test_text_without_spaces_equals_a_plain_segmentation(chinese):
    rng = random.Random(2)
    words = [p.decode() for p in chinese.pieces] + ["é", "x", "。", "😀"]
    texts = ["".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(200)]
    found = tokenizer.Encoder(chinese).encode(pa.array(texts, pa.large_string())).to_pylist()
    assert found == [plain_ids(" " + t, chinese) for t in texts]


def test_an_unbroken_megabyte(vocabulary, library, chinese):
    rng = random.Random(4)
    words = [p.decode() for p in chinese.pieces]
    long = "".join(rng.choices(words, k=150_000))
    assert len(long.encode()) > 1_000_000
    assert tokenizer.Encoder(chinese).encode(pa.array([long], pa.large_string())).to_pylist() == [plain_ids(" " + long, chinese)]
    # The library adds scores in single precision, which only decides rightly on shorter texts.
    letters = ["".join(rng.choices("etaoinshr", k=k)) for k in (3000, 1_000_000)]
    short, long = tokenizer.Encoder(vocabulary).encode(pa.array(letters, pa.large_string())).to_pylist()
    assert short == library.encode(letters[0])
    assert [len(long)] == token_counts.PieceCounter(vocabulary).count(Block(pa.array(letters[1:], pa.large_string()))).tolist()
