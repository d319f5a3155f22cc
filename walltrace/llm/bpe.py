"""Byte-level BPE encoding and decoding with a given vocabulary.

A piece of text is encoded without replaying merges.  For each of its prefixes
there is exactly one token that can come last in the prefix's encoding: the
longest vocabulary match ending there that is compatible with the last token
of the prefix before it.  An Aho-Corasick automaton yields the matches, a test
on token pairs decides compatibility, and following the last tokens back from
the end gives the ids.

Pieces repeat a lot, so each worker remembers the ids of recent ones, within
fixed memory; long texts are encoded in blocks.  Null and empty texts have no
ids; null ids decode to the empty text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import in_slices, table, text_or_empty

# The byte-level split pattern: contractions, words, numbers and signs with a leading space, white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# How many pieces each worker remembers twice over, and how long they may be; how many pairs of tokens.
REMEMBERED = 150_000
REMEMBERED_CHARS = 64
REMEMBERED_PAIRS = 400_000
# Characters encoded at once.
BLOCK = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of each token of a vocabulary file."""
    letters = byte_letters()
    return ({i: bytes(letters[c] for c in name) for name, i in spec["model"]["vocab"].items()}
            | {t["id"]: t["content"].encode() for t in spec["added_tokens"]})


class Vocabulary:
    """Tokens of a byte-level BPE file in the format of the tokenizers library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = token_bytes(spec)
        # Rank and outcome of each merge, and the two halves each merged token was made from.
        self.merged = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.halves = {token: (pair, rank) for pair, (rank, token) in self.merged.items()}
        self.length = {i: len(token) for i, token in bytes_of.items()}
        self.matches = ahocorasick.Automaton()
        for i in set(ids.values()).difference(self.special.values()):
            self.matches.add_word(bytes_of[i].decode("latin-1"), i)
        self.matches.make_automaton()
        self.split = regex.compile(PIECES).findall
        # No piece reaches across a space that follows a visible character.
        self.border = regex.compile(r"\P{White_Space}(?= )").search
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[int, bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        Undo the merges on either side of the border, latest first.  The tokens
        would have joined if two neighbours met at the border whose merge comes
        before the one that closed either of them.
        """
        closes = len(self.merged)
        right_closed = True
        while True:
            found = self.merged.get((left, right))
            if found is not None and (found[0] < closes or found[0] == closes and not right_closed):
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[1] > b[1]:
                (_, left), closes = a
                right_closed = True
            else:
                (right, _), closes = b
                right_closed = False

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode().decode("latin-1")
        length, pairs = self.length, self.pairs
        # last[n]: the last token of the first n bytes.
        last: list[int | None] = [None] * (len(data) + 1)
        for end, token in self.matches.iter(data):
            end += 1
            if last[end] is None:
                before = end - length[token]
                if before:
                    left = last[before]
                    if left is None:
                        continue
                    pair = left << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.compatible(left, token)
                    if not fits:
                        continue
                last[end] = token
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        if len(pairs) > REMEMBERED_PAIRS:
            pairs.clear()
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        parts = self.specials.split(text) if self.specials else [text]
        return np.concatenate([np.array([self.special[p]], np.int32) if i % 2 else self._encode_plain(p)
                               for i, p in enumerate(parts)])

    def _encode_plain(self, text: str) -> np.ndarray:
        blocks, at = [], 0
        while len(text) - at > BLOCK and (border := self.border(text, at + BLOCK)):
            blocks.append(self._encode_block(text[at:border.end()]))
            at = border.end()
        blocks.append(self._encode_block(text[at:]))
        return np.frombuffer(b"".join(blocks), np.int32)

    def _encode_block(self, text: str) -> bytes:
        pieces = self.split(text)
        known, long = self.recent, []
        for piece in set(pieces).difference(known):
            ids = self.older.get(piece) or np.array(self.encode_piece(piece), np.int32).tobytes()
            known[piece] = ids
            if len(piece) > REMEMBERED_CHARS:
                long.append(piece)
        encoded = b"".join(map(known.__getitem__, pieces))
        for piece in long:
            del known[piece]
        if len(known) > REMEMBERED:
            self.older, self.recent = known, {}
        return encoded


@lru_cache(maxsize=1)
def vocabulary(content: str) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    return Vocabulary(content)


@lru_cache(maxsize=1)
def decoding(content: str) -> np.ndarray:
    """The bytes of each token, in the order of ids."""
    tokens = token_bytes(json.loads(content))
    table = np.full(max(tokens) + 1, b"", object)
    table[list(tokens)] = list(tokens.values())
    return table


def encoder(content: str) -> Callable[[Column], Column]:
    """A column function from texts to their token ids; ``content`` is the vocabulary file's text."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(content)
        for texts in in_slices(batches):
            ids = [words.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
    return encode


def decoder(content: str) -> Callable[[Column], Column]:
    """A column function from token ids back to text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = decoding(content)
        for rows in in_slices(batches):
            ids = rows.flatten().to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
            texts = np.split(ids, ends[:-1]) if len(rows) else []
            yield pa.array([b"".join(tokens[t].tolist()).decode("utf-8", "replace") for t in texts], pa.string())
    return decode


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of each text."""
    encode = encoder(read_vocabulary(vocabulary_path))
    return docs.withColumn(output, encode(text_or_empty(text)))


def decode_documents(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids stand for."""
    decode = decoder(read_vocabulary(vocabulary_path))
    return docs.withColumn(output, decode(F.col(ids)))


def token_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(table(spark, folder, "documents").select("doc_id", "text"), path).select("doc_id", "token_ids")
    return decode_documents(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
