"""Byte-pair encoding with a segment tree over adjacent pair ranks.

A word's leaves hold, for each pair of neighbouring symbols, the pair's merge
rank and place.  The root is then the leftmost pair of lowest rank.  Merging it
changes three leaves at most, each refreshed along one path to the root, until
no pair of the word can merge.  The trees of many words of like length are rows
of one array, so each step advances all of them.

The vocabulary is the JSON file of a word-level tokenizer: texts are brought to
NFC and lower case, white space is dropped, and a word's last symbol carries the
end-of-word mark.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, slices

NONE = np.int64(1) << 60
CACHED_WORDS = 300_000  # encoded words that a task remembers before it starts afresh
# The characters that count as white space.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                          0x205F, 0x3000]))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def word_patterns() -> tuple[frozenset[str], str, str]:
    """Contractions, runs of letters, single numerals and runs of other signs.

    Python's classes count numerals such as fractions as letters, so chunks
    with one take the second, slower pattern, which names them all."""
    numerals = "".join(c for c in map(chr, range(0x110000))
                       if unicodedata.category(c) in ("Nl", "No") and c.isalnum())
    separators = "\x1c\x1d\x1e\x1f"  # white space to Python only
    contractions = "'s|'t|'re|'ve|'m|'ll|'d"
    return (frozenset(numerals + separators), rf"{contractions}|[^\W\d_]+|\d|(?:[^\w\s]|_)+",
            rf"{contractions}|[^\W\d_{numerals}]+|[\d{numerals}]|(?:[^\w{SPACE}]|_)+")


class WordEncoder:
    """Encodes words (UTF-8) to ids; built from a parsed tokenizer file."""

    def __init__(self, model: dict, added: list[dict]):
        vocab = dict(model["vocab"])
        end = model.get("end_of_word_suffix") or ""
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in added}
        self.special = {t["content"]: t["id"] for t in added}
        self.inner = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.last = np.array([vocab[s + end] for s in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(self.tokens) + 1
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = np.append(pairs[order], NONE), np.append(order, 0)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        pair = left * self.width + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at] * leaves + place, NONE)

    def _encode_like(self, words: list[bytes], size: np.ndarray, leaves: int) -> list[list[int]]:
        n = len(words)
        flat = np.frombuffer(b"".join(words), np.uint8)
        rows = np.repeat(np.arange(n), size)
        places = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
        symbol = np.zeros((n, leaves + 2), np.int64)
        symbol[rows, places] = np.where(places == size[rows] - 1, self.last[flat], self.inner[flat])
        place = np.arange(leaves)
        tree = np.full((n, 2 * leaves), NONE)
        leaf = self._leaf(symbol[:, :leaves], symbol[:, 1:leaves + 1], place, leaves)
        tree[:, leaves:] = np.where(place < size[:, None] - 1, leaf, NONE)
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.arange(1, leaves + 3), (n, 1))
        before = np.tile(np.arange(-1, leaves + 1), (n, 1))
        alive = np.arange(leaves + 2) < size[:, None]

        def update(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + leaves
            tree[row, node] = value
            for _ in range(leaves.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], leaves)
            right = after[row, at]
            new = self.merged[rank]
            symbol[row, at] = new
            alive[row, right] = False
            follows = after[row, right]
            after[row, at] = follows
            more = follows < size[row]
            before[row[more], follows[more]] = at[more]
            inside = right < leaves
            update(row[inside], right[inside], np.full(inside.sum(), NONE))
            update(row, at, np.where(more, self._leaf(new, symbol[row, np.where(more, follows, 0)], at, leaves), NONE))
            ahead = before[row, at]
            has = ahead >= 0
            update(row[has], ahead[has], self._leaf(symbol[row[has], ahead[has]], new[has], ahead[has], leaves))
            row = row[tree[row, 1] < NONE]
        flat, ends = symbol[alive].tolist(), np.cumsum(alive.sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, in order."""
        size = np.array([len(w) for w in words], np.int64)
        leaves = np.array([1 << max(0, int(s) - 2).bit_length() for s in size], np.int64)
        out: list = [None] * len(words)
        for width in np.unique(leaves):
            same = np.flatnonzero(leaves == width)
            for part in np.array_split(same, max(1, int(len(same) * width) >> 20)):
                for i, ids in zip(part, self._encode_like([words[i] for i in part], size[part], int(width))):
                    out[i] = ids
        return out


def load_encoder(path: str) -> tuple[WordEncoder, tuple[frozenset[str], str, str]]:
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    return WordEncoder(parsed["model"], parsed["added_tokens"]), word_patterns()


def normalise(text: str) -> str:
    """NFC and lower case, each character for itself (no final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def text_encoder(encoder: WordEncoder, patterns: tuple[frozenset[str], str, str]):
    """A function from texts to (number of ids, ids and tokens joined by blanks) of each."""
    unusual, plain, full = patterns[0], *(re.compile(p).findall for p in patterns[1:])
    parts_of = re.compile("(" + "|".join(map(re.escape, encoder.special)) + ")").split if encoder.special else None
    separated = re.compile(r"[\x1c-\x1f]").search  # split() drops these, the vocabulary's rules don't
    split_space = re.compile(f"[^{SPACE}]+").findall
    known: dict[str, tuple[str, str]] = {}  # ids and tokens of a chunk, each followed by a blank
    decimals, tokens = {i: f"{i} " for i in encoder.tokens}, {i: f"{t} " for i, t in encoder.tokens.items()}

    def chunks(text: str) -> list[str]:
        """Text between white space; special tokens stand for themselves."""
        if parts_of is not None and any(s in text for s in encoder.special):
            parts = parts_of(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else chunks(p))]
        return split_space(text) if separated(text) else text.split()

    def encode(texts: list[str]) -> list[tuple[int, str, str]]:
        if len(known) > CACHED_WORDS:
            known.clear()
        if not known:
            known.update({t: (f"{i} ", f"{t} ") for t, i in encoder.special.items()})
        cuts = [chunks(t) for t in texts]
        new = list(set().union(*cuts).difference(known))
        words = [(plain if unusual.isdisjoint(c) else full)(c) for c in map(normalise, new)]
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, encoder.encode([w.encode("utf-8", "surrogatepass") for w in distinct])))
        for chunk, own in zip(new, words):
            found = [i for w in own for i in ids[w]]
            known[chunk] = ("".join([decimals[i] for i in found]), "".join([tokens[i] for i in found]))
        out = []
        for cut in cuts:
            found = [known[c] for c in cut]
            numbers = "".join([f[0] for f in found])
            out.append((numbers.count(" "), numbers[:-1], "".join([f[1] for f in found])[:-1]))
        return out
    return encode


def encode_texts(docs: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """Encode and decode each whole ``text`` with the vocabulary file ``tokenizer``.

    Returns ``doc_id, n_tokens, ids, decoded``: the ids as decimals joined by
    one blank and the text that decoding them gives.  With ``digests`` the last
    two are SHA-256 digests in hexadecimal, taken before the long strings leave
    the task.  A null text is an empty one: no ids, empty decoded text.  Rows
    may repeat; other columns are ignored.
    """
    loaded = load_encoder(tokenizer)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(*loaded)
        for whole in batches:
            for batch in slices(whole, 256):
                found = encode(pc.fill_null(batch.column("text"), "").to_pylist())
                texts = [[f[i] for f in found] for i in (1, 2)]
                if digests:
                    texts = [[hashlib.sha256(t.encode()).hexdigest() for t in side] for side in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()), *map(pa.array, texts)],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(make, "doc_id long, n_tokens long, ids string, decoded string")


def bpe_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(read_table(spark, base_dir, "documents"), path, digests=True).select(
        "doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))
