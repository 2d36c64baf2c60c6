"""Packing: every piece is placed once, no capacity is exceeded, and few sequences are used."""

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from address_engine.llm import jobs, packing

SCHEMA = "doc_id long, text string, length string, piece string"
# Made-up texts: none, empty, the name of a special token, white space beyond what the fast encoder reads, repeats.
TEXTS = [None, "", "a", "<|endoftext|> twice <|endoftext|>", "It's  odd text  \n\n É 漢字 12345", "word " * 5000, "word " * 5000,
         " " * 400_000 + "x", "end" + "\n" * 150_000]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    t.encode_special_tokens = True
    return t


def check_places(rows, tokens=2048):
    """Sequences are filled from 0 without gaps and never beyond their end; their number is returned."""
    by = {}
    for sequence, offset, length in rows:
        by.setdefault(sequence, []).append((offset, length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= tokens
    return len(by)


def test_pieces_hold_all_ids(spark, tokenizer):
    docs = spark.createDataFrame([(k if k % 4 else None, t, "x", "y") for k, t in enumerate(TEXTS)], SCHEMA)
    rows = packing.token_pieces(docs, 1000).collect()
    assert all(len(r.ids) == 4 * r.length and r.length <= 1000 for r in rows)
    assert all(r.length == 1000 for r in rows if r.piece)  # only a first piece may be shorter
    whole = {}
    for r in sorted(rows, key=lambda r: r.start):
        whole.setdefault(r.i, []).append(r.ids)
    for k, text in enumerate(TEXTS):
        if k % 4:
            ids = np.frombuffer(b"".join(whole[k]), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_whole_table(spark, tokenizer):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.packed_sequences(spark, folder).collect()
    expected = {}
    for r in jobs.read(spark, folder, "documents").collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        while at < len(ids):
            size = len(ids) if len(ids) <= 2048 else (len(ids) - at) % 2048 or 2048
            expected[r.doc_id, at] = (size, crc32(ids[at: at + size].tobytes()))
            at += size
    assert {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in rows} == expected
    used = check_places([(r.sequence_id, r.offset, r.length) for r in rows])
    least = -(-sum(r.length for r in rows) // 2048)
    assert used <= 1.005 * least + 1


def test_every_capacity_holds(spark):
    rng = np.random.default_rng(3)
    lengths = np.concatenate([rng.integers(1, 600, 3000), np.full(2000, 7)])
    rows = spark.createDataFrame([(int(n),) for n in lengths], "length long")
    placed = packing.pack(rows, tokens=1000, documents=6, attention=400_000, group=700).toPandas()
    assert sorted(placed["length"]) == sorted(lengths)
    check_places(placed[["sequence_id", "offset", "length"]].to_numpy(), 1000)
    each = placed.assign(cost=placed["length"] ** 2).groupby("sequence_id").agg(n=("length", "size"), cost=("cost", "sum"))
    assert each["n"].max() == 6 and each["cost"].max() <= 400_000


def test_best_fit_equals_plain_search():
    """The choice of bins against one that tries every open bin in turn."""
    rng = np.random.default_rng(5)
    lengths, capacity, weights = rng.integers(1, 500, 2500), np.array([1000.0, 9, 500_000]), np.array([1.0, 0.5, 0.2])
    bins, offsets = packing.best_fit(lengths, capacity, weights)
    left, expected = [], np.empty(len(lengths), int)
    for k in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[k], 1, lengths[k] ** 2])
        fits = [(sum(weights * ((r - need) / capacity) ** 2), b) for b, r in enumerate(left) if (r >= need).all()]
        if not fits:
            left.append(capacity.copy())
        expected[k] = b = min(fits)[1] if fits else len(left) - 1
        left[b] -= need
    # Sums in another order may break a tie the other way, so the number of bins and nearly all places must agree.
    assert bins.max() == expected.max() and (bins == expected).mean() > 0.9


def test_odd_inputs(spark):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], SCHEMA))).count() == 0
    same = spark.createDataFrame([(5,)] * 1000, "length long")
    # Each of the ten groups may leave one sequence partly filled.
    assert packing.pack(same, tokens=50, group=100).select("sequence_id").distinct().count() <= 110
    with pytest.raises(PythonException, match="does not fit"):
        packing.pack(spark.createDataFrame([(51,)], "length long"), tokens=50).collect()
