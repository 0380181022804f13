"""Byte-level BPE: texts to token ids by a public rank file, and back.

A text is split by a pattern, and each piece is merged on its own: the adjacent pair
with the lowest rank first, the leftmost of equal ones. A segment tree over the byte
positions of a piece holds the lowest pair in its root. A merge changes the pairs of
two live neighbours at most, which are updated on their paths to the root. The trees
of many pieces are rows of one array, so that a step merges one pair in each of them.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from reviewlens.llm.encoding import StretchEncoder
from reviewlens.llm.text import cuts, per_row, ragged_take, utf8, words
from reviewlens.sources.tables import read_table

#: Contractions, then letters, digits or other marks with at most one space before
#: them, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Tree nodes that are merged in one step.
TREE_NODES = 1 << 16

_NONE = np.int64(2**62)
_POSITION = np.int64(2**32 - 1)
#: White space outside ASCII. A run of it may go on past a word end.
_WIDE_SPACE = regex.compile(r"[\s--[\x00-\x7F]]", regex.V1)


class RankedVocabulary:
    """Tokens of a rank file, with all pairs of tokens that join into another."""

    def __init__(self, rank_file: bytes):
        ranks = {}
        for line in rank_file.splitlines():
            if line:
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def pair_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of the token that each pair joins into; negative ids join none."""
        pair = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        ok = (self.pairs[found] == pair) & (left >= 0) & (right >= 0)
        return np.where(ok, self.joined[found] << 32 | at, _NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces of similar length, none empty, and each piece's number of ids."""
        n, width = len(pieces), max(2, 1 << (max(map(len, pieces)) - 1).bit_length())
        lengths = np.array([len(p) for p in pieces])
        # Flat arrays with a row per piece; the last column of a row ends every piece.
        step = width + 1
        token = np.full((n, step), -1, np.int64)
        token[:, :width][np.arange(width) < lengths[:, None]] = self.single[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        tree = np.full((n, 2 * width), _NONE)
        row, at = np.nonzero(token[:, 1:] >= 0)
        tree[row, width + at] = self.pair_keys(token[row, at], token[row, at + 1], at)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(
                tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2]
            )
            level //= 2
        token, tree = token.ravel(), tree.ravel()
        after = np.tile(np.arange(1, step + 1), n)
        before = after - 2
        live = np.flatnonzero(tree[1 :: 2 * width] < _NONE)
        while len(live):
            row, root = live * step, live * 2 * width
            best = tree[root + 1]
            at, merged = best & _POSITION, best >> 32
            gone = after[row + at]
            following, previous = after[row + gone], before[row + at]
            token[row + at], token[row + gone] = merged, -1
            after[row + at] = following
            before[row + following] = at
            tree[root + width + gone] = _NONE
            tree[root + width + at] = self.pair_keys(merged, token[row + following], at)
            inner = previous >= 0
            previous, row, root_inner = previous[inner], row[inner], root[inner]
            tree[root_inner + width + previous] = self.pair_keys(
                token[row + previous], merged[inner], previous
            )
            root = np.concatenate([root, root, root_inner])
            node = width + np.concatenate([at, gone, previous])
            for _ in range(width.bit_length() - 1):
                node >>= 1
                child = root + 2 * node
                tree[root + node] = np.minimum(tree[child], tree[child + 1])
            live = live[tree[live * 2 * width + 1] < _NONE]
        kept = token >= 0
        return token[kept], kept.reshape(n, step).sum(1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and each one's number; a piece that is a token is not split."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        split = np.flatnonzero(whole < 0)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        split = split[np.argsort(lengths[split], kind="stable")]
        order, ids, counts = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]], []
        counts.append(np.ones(len(ids[0]), np.int64))
        while len(split):
            width = 1 << (int(lengths[split[0]]) - 1).bit_length()
            end = int(np.searchsorted(lengths[split], width, "right"))
            end = min(end, max(1, TREE_NODES // width))
            merged, count = self.merge([pieces[i] for i in split[:end].tolist()])
            order.append(split[:end])
            ids.append(merged)
            counts.append(count)
            split = split[end:]
        place = np.empty(len(pieces), np.int64)
        place[np.concatenate(order)] = np.arange(len(pieces))
        counts = np.concatenate(counts)
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ragged_take(np.concatenate(ids), ends, place), counts[place]

    def encode_texts(self, texts: list[str], pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number of ids of each."""
        split = list(map(pattern.findall, texts))
        pieces = list(chain.from_iterable(split))
        distinct = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        ids, counts = self.encode_pieces([p.encode() for p in distinct])
        kind = np.fromiter(map(distinct.__getitem__, pieces), np.int64, len(pieces))
        ends = np.concatenate([[0], np.cumsum(counts)])
        text_ends = np.concatenate([[0], np.cumsum(list(map(len, split)))]).astype(np.int64)
        return ragged_take(ids, ends, kind), per_row(counts[kind], text_ends)


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> RankedVocabulary:
    return RankedVocabulary(rank_file)


@lru_cache(maxsize=2)
def _stretches(rank_file: bytes, pattern: str) -> StretchEncoder:
    return StretchEncoder(partial(vocabulary(rank_file).encode_texts, pattern=regex.compile(pattern)))


def _encode(texts: pa.Array, rank_file: bytes, pattern: str) -> pa.Array:
    data, offsets = utf8(texts)
    encode, parts, counts = _stretches(rank_file, pattern), [], []
    for a, b in cuts(offsets):
        block, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if pattern == SPLIT_PATTERN and not _WIDE_SPACE.search(block.tobytes().decode()):
            # No piece holds the end of a word and the white space after it.
            _, stop, owner = words(block, ends)
            last = np.diff(owner, append=-1) != 0
            stop[last] = ends[1:][owner[last]]
            full = np.diff(ends) > 0
            only_space = full & (np.bincount(owner, minlength=b - a) == 0)
            stop = np.sort(np.concatenate([stop, ends[1:][only_space]]))
            start = np.concatenate([[0], stop[:-1]]) if len(stop) else stop
            owner = np.searchsorted(ends, start, "right") - 1
        else:
            owner = np.flatnonzero(np.diff(ends))
            start, stop = ends[owner], ends[owner + 1]
        ids, n = encode(block, start, stop)
        parts.append(ids)
        counts.append(np.bincount(owner, n, minlength=b - a).astype(np.int64))
    counts = np.concatenate([[0], *counts]).astype(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *parts]))
    )


def encode_text(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text; null is encoded as empty. Special tokens are ordinary text."""
    encode = partial(_encode, rank_file=rank_file, pattern=pattern)

    def token_ids(texts: pa.Array) -> pa.Array:
        return encode(texts)

    return F.arrow_udf(token_ids, ArrayType(IntegerType()))(text)


def decode_tokens(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null gives no bytes."""

    def token_bytes(lists: pa.Array) -> pa.Array:
        known = vocabulary(rank_file)
        tokens = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        parts, ends = [], np.concatenate([[0], np.cumsum(counts)])
        for a, b in cuts(ends * 4):
            part = tokens[ends[a] : ends[b]]
            sizes = np.concatenate([[0], np.cumsum(known.ends[part + 1] - known.ends[part])])
            data = ragged_take(known.bytes, known.ends, part).tobytes()
            at = sizes[ends[a : b + 1] - ends[a]].tolist()
            parts += [data[x:y] for x, y in zip(at, at[1:])]
        return pa.array(parts, pa.binary())

    return F.arrow_udf(token_bytes, BinaryType())(ids)


def read_rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of the tokenizer folder, which TOKENIZER_DIR names by default."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def token_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_rank_file()
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", encode_text(F.col("text"), ranks).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
