"""Byte-level BPE: texts to token ids and back, from a tokenizer's JSON file.

The merges of a word are found with a segment tree over the ranks of its adjacent
pairs.  The root holds the lowest rank, the walk down prefers the left child and so
reaches the leftmost pair of that rank, and a merge changes three leaves.  Words of any
length thus take time in proportion to their length times its logarithm.  Short words
are merged many at a time, each in its own row of the same arrays.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers of this family cut a text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NEVER = 1 << 30
_SHORT = 64  # bytes of the longest words that are merged side by side and remembered
_REMEMBERED = 1 << 19  # words
_LETTERS = 1 << 20  # characters of the texts that are cut into words at a time


def _byte_letters() -> dict[str, int]:
    """Letter that stands for each byte in the file: printable bytes for themselves,
    the others for the letters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, definition: str):
        """``definition`` is the text of a tokenizer's JSON file."""
        data = json.loads(definition)
        if data["model"]["type"] != "BPE" or (data.get("pre_tokenizer") or {}).get("type") != "ByteLevel" \
                or data.get("normalizer") or data["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("needs a byte-level BPE tokenizer without normaliser and prefix space")
        letters = _byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items()
                      if all(c in letters for c in token)}
        self.added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.token_bytes = {i: token for token, i in vocabulary.items()} | {i: t.encode() for t, i in self.added.items()}
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.words = regex.compile(WORDS)
        names = sorted(self.added, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, names))) if names else None
        names = {name: np.array([i], "<u4").tobytes() for name, i in self.added.items()}
        self.named, self.known = names, dict(names)
        # The same ranks for whole arrays: pairs as sorted numbers, and a table of byte pairs.
        self.none = max(self.token_bytes) + 1
        pairs = np.array([left * (self.none + 1) + right for left, right in self.ranks] + [1 << 62])
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.array([*self.ranks.values(), _NEVER])[order]
        self.merged_ids, self.first_ids = np.array(self.merged), np.array(self.byte_ids)
        self.first_ranks = self._ranks(self.first_ids[:, None], self.first_ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids."""
        wanted = left * (self.none + 1) + right
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.pair_ranks[found], _NEVER)

    def merge_many(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Packed token ids of words of at most ``leaves`` bytes, a power of two.

        Every word has a row with its own segment tree; a step merges one pair in each
        row that still has one."""
        count = len(words)
        sizes = np.fromiter(map(len, words), np.int64, count)
        letters = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(count, leaves)
        places = np.arange(leaves + 1)
        ids = np.full((count, leaves + 1), self.none)
        ids[:, :-1] = np.where(places[:-1] < sizes[:, None], self.first_ids[letters], self.none)
        tree = np.full((count, 2 * leaves), _NEVER)
        tree[:, leaves:-1] = np.where(places[1:-1] < sizes[:, None], self.first_ranks[letters[:, :-1], letters[:, 1:]], _NEVER)
        for level in (leaves >> i for i in range(leaves.bit_length() - 1)):
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
        following, before = np.tile(places + 1, (count, 1)), np.tile(places - 1, (count, 1))
        before[:, 0] = leaves - 1  # this leaf never holds a pair
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] < _NEVER]):
            rank, node = tree[rows, 1], np.ones(len(rows), np.int64)
            while node[0] < leaves:
                node *= 2
                node += tree[rows, node] != rank
            left = node - leaves
            gone = following[rows, left]
            after, prior = following[rows, gone], before[rows, left]
            new = self.merged_ids[rank]
            ids[rows, left], ids[rows, gone] = new, self.none
            following[rows, left], before[rows, after] = after, left
            changed = np.stack([gone, left, prior]) + leaves
            tree[rows, changed[0]] = _NEVER
            tree[rows, changed[1]] = self._ranks(new, ids[rows, after])
            tree[rows, changed[2]] = np.where(left > 0, self._ranks(ids[rows, prior], new), _NEVER)
            while changed[0, 0] > 1:
                changed //= 2
                tree[rows, changed] = np.minimum(tree[rows, 2 * changed], tree[rows, 2 * changed + 1])
        alive = ids != self.none
        packed = ids[alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(alive.sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        count, ranks = len(ids), self.ranks
        if count < 2:
            return tuple(ids)
        leaves = 1 << (count - 1).bit_length()
        tree = [_NEVER] * (2 * leaves)
        for i in range(count - 1):
            tree[leaves + i] = ranks.get((ids[i], ids[i + 1]), _NEVER)
        for i in range(leaves - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        following, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while (rank := tree[1]) < _NEVER:
            node = 1
            while node < leaves:
                node *= 2
                if tree[node] != rank:
                    node += 1
            left = node - leaves
            gone = following[left]
            after = following[gone]
            ids[left], ids[gone], following[left] = self.merged[rank], -1, after
            changed = [(gone, _NEVER), (left, ranks.get((ids[left], ids[after]), _NEVER) if after < count else _NEVER)]
            if after < count:
                before[after] = left
            if before[left] >= 0:
                changed.append((before[left], ranks.get((ids[before[left]], ids[left]), _NEVER)))
            for leaf, value in changed:
                node = leaves + leaf
                tree[node] = value
                while node > 1:
                    node //= 2
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == low:
                        break
                    tree[node] = low
        return tuple(i for i in ids if i >= 0)

    def _cut(self, text: str) -> Iterator[str]:
        """Words of a text, and strings of added tokens, in order."""
        start = 0
        for match in self.specials.finditer(text) if self.specials else ():
            yield from self.words.findall(text[start:match.start()])
            yield match[0]
            start = match.end()
        rest = text[start:] if start else text
        yield from self.words.findall(rest) if len(rest) <= _LETTERS else (m[0] for m in self.words.finditer(rest))

    def _pack(self, texts: Iterable[Iterable[str]]) -> list[bytes]:
        """Packed token ids of texts that are cut into words."""
        texts = [list(words) for words in texts]
        if len(self.known) > _REMEMBERED:
            self.known = dict(self.named)
        unseen, long = {}, []
        for word in set(chain.from_iterable(texts)).difference(self.known):
            letters = word.encode("utf-8", "surrogatepass")
            if len(letters) > _SHORT:
                self.known[word] = np.array(self.merge(letters), "<u4").tobytes()
                long.append(word)
            else:
                unseen.setdefault(max(8, 1 << (len(letters) - 1).bit_length()), []).append((word, letters))
        for leaves, found in unseen.items():
            words, letters = zip(*found)
            self.known.update(zip(words, self.merge_many(letters, leaves)))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for word in long:
            del self.known[word]
        return packed

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers; strings of
        added tokens become their ids."""
        if sum(map(len, texts)) <= _LETTERS:
            return self._pack(map(self._cut, texts))
        if len(texts) > 1:
            half = len(texts) // 2
            return self.encode_all(texts[:half]) + self.encode_all(texts[half:])
        return [b"".join(self._pack([words])[0] for words in batched(self._cut(texts[0]), _LETTERS // 4))]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return np.frombuffer(self.encode_all([text])[0], "<u4").tolist()

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def _load(spark, path: str):
    """The file's text, read by Spark and shared with all tasks."""
    return spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first()[0])


_ROWS = 256  # rows handled and passed on at a time, so that workers stay small


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids, n_tokens`` for rows of id and text, in this order.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers.  Null texts
    count as empty and have no tokens; whole texts are encoded.  With ``decoded`` the
    ids are decoded again in the same pass, into a column ``text``."""
    definition = _load(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                packed = bpe.encode_all([text or "" for text in batch.column(1).to_pylist()])
                columns = {"doc_id": batch.column(0), "ids": pa.array(packed, pa.binary()),
                           "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64())}
                if decoded:
                    columns["text"] = pa.array([bpe.decode(np.frombuffer(p, "<u4").tolist()) for p in packed], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    ids, texts = docs.columns[:2]
    return docs.select(F.col(ids).cast("long").alias("doc_id"), F.col(texts).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary, n_tokens long" + (", text string" if decoded else ""))


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Adds the decoded ``text`` to the rows of ``encode``."""
    definition = _load(tokens.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                texts = [bpe.decode(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "n_tokens", "text"])

    return tokens.select("doc_id", "ids", "n_tokens").mapInArrow(run, "doc_id long, ids binary, n_tokens long, text string")
