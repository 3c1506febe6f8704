from __future__ import annotations

import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm import bpe, fingerprints, packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_bpe_equals_the_library(odd_docs, no_docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = bpe.encode_texts(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids)))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_packed_pieces_hold_the_library_ids(odd_docs, no_docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = packing.pack_texts(odd_docs, path).collect()
    for doc_id in set(texts) - {0}:  # 0 is there twice
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        assert sum(length for _, _, length, _ in own) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == crc for _, s, n, crc in own)
        assert all(n == 1024 for _, _, n, _ in own[1:])
    for _, group in itertools.groupby(sorted((r.sequence_id, r.offset, r.length) for r in rows), key=lambda r: r[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_texts(no_docs, path).count() == 0


@pytest.mark.parametrize("white", [" ", "\n", " \n\t\u00a0"])
def test_long_white_space_is_encoded(white):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = packing.byte_level_encoder(file.read())
    text = f"Start{white * 300_000}end"
    assert encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[5, 4, 3], [7, 7, 2], [9, 5, 4, 1], [6, 6, 6]])
def test_fullest_combination(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    best = max(sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if sum(c) <= 10)
    chosen = packing.fullest(counts, 10)
    assert sum(k * n for k, n in chosen.items()) == best and all(counts[k] >= n for k, n in chosen.items())


def test_common_extension_and_spans():
    a, b = fingerprints.Prefixes("xxhello world"), fingerprints.Prefixes("hello words")
    assert fingerprints.common_extension(a, 2, b, 0) == len("hello wor")
    assert a.span(2, 7) == b.span(0, 5) != b.span(1, 6)


def test_compared_texts(odd_docs, no_docs):
    """Against all windows of both texts, counted in full."""
    def windows(text):
        return {text[i:i + fingerprints.WINDOW] for i in range(max(1, len(text) - fingerprints.WINDOW + 1))} if text else set()

    pairs = odd_docs.withColumn("other", F.expr("concat(left(text, 60), ' and so on')"))
    rows = pairs.select("text", "other", fingerprints.compare_texts(pairs.text, pairs.other).alias("c")).select(
        "text", "other", "c.*", fingerprints.fingerprint_likeness(F.col("c.fingerprint"), F.col("c.other_fingerprint")).alias("again")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        own, other = r.text or "", r.other or ""
        a, b = windows(own), windows(other)
        exact = 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0
        assert abs(r.likeness - exact) < (0.25 if len(a | b) > fingerprints.SKETCH else 1e-9) and r.again == r.likeness
        assert r.shared_start == len(os.path.commonprefix([own, other]))
    marks = {r.text or "": r.fingerprint for r in rows}
    assert len(set(marks.values())) == len(marks) and all(marks[r.text or ""] == r.fingerprint for r in rows)
    assert no_docs.select(fingerprints.compare_texts(F.col("text"), F.col("key"))).count() == 0
