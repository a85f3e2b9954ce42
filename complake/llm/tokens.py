"""Token ids of a text collection in compressed shards.

A shard is a row of a Parquet table.  It holds the ids of about two million tokens of
consecutive documents, compressed by a grammar (see ``grammar``), with the size of every
document, so any document can be decoded alone.  Shards are ordered by ``part`` and
``number``.
"""

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complake.llm.grammar import Shard, compress, expand
from complake.llm.storage import Workspace

END = 0
SHARD_IDS = 1 << 21
#: A worker process remembers the ids of up to twice as many pieces of text.
REMEMBERED = 600_000
#: How a byte-level tokenizer splits a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece that can be encoded alone.
REGULAR = re.compile(r" ?\S+").fullmatch
SHARDS = ("part int, number int, ids long, first int, doc_ids array<long>, sizes array<int>, "
          "rules binary, lengths binary, symbols binary, wide boolean")


class Pieces(dict):
    """What ``learn`` gives for pieces of text, computed when they are first asked for.

    Pieces that ``older`` holds are taken over from there.  When a table is full, the next one
    starts from it, so pieces in use stay known and the others go.
    """

    def __init__(self, learn: Callable[[str], bytes | None], older: dict):
        self.learn, self.older = learn, older

    def __missing__(self, piece: str) -> bytes | None:
        ids = self[piece] = self.older.get(piece) or self.learn(piece)
        return ids


class Encoder:
    """Encodes texts, remembering the ids of words.

    A byte-level tokenizer splits a text before it merges anything, and a split always lies
    before a single space and around a single line feed.  Each piece between them can
    therefore be encoded once.  Texts with white space of three or more characters, or with
    special tokens, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        kind = repr(self.tokenizer.pre_tokenizer)
        plain = not any(t.isalpha() or re.search(r"\s", t) for t in self.special)  # no word holds a special token
        self.splits = self.tokenizer.normalizer is None and plain and kind == (
            "ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)")
        self.whole = re.compile("|".join([r"\s{3}|\s{2}\Z", *map(re.escape, self.special)]))
        # The model knows bytes by visible characters: most stand for themselves, the rest follow in order.
        shown = sorted(map(ord, ByteLevel.alphabet()))
        hidden = [b for b in range(256) if b not in shown]
        self.visible = "".join(map(chr, range(256))).translate(dict(zip(hidden, (c for c in shown if c > 255))))
        self.known = Pieces(self._learn, {})

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, piece: str) -> bytes | None:
        """The ids of a piece, word by word; None if it has other white space or a special token."""
        if not piece.removeprefix(" ").isalpha() and piece != "\n":
            if not piece:
                return b""
            if not REGULAR(piece) or any(map(piece.__contains__, self.special)):
                return None
            words = SPLIT.findall(piece)
            if len(words) > 1:
                return b"".join(map(self.known.__getitem__, words))
        seen, _ = charmap_decode(piece.encode(), "strict", self.visible)
        return array("I", [t.id for t in self.tokenize(seen)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        if not self.splits or "\0" in text or "\n\n" in text and self.whole.search(text):
            return self._encode(text)
        if len(self.known) > REMEMBERED:
            self.known.older = {}
            self.known = Pieces(self._learn, self.known)
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        ids = list(map(self.known.__getitem__, pieces))
        if None in ids:
            if self.whole.search(text):
                return self._encode(text)
            ids = [self._encode(p) if i is None else i for i, p in zip(ids, pieces)]
        return b"".join(ids)


@cache
def encoder_for(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share the words it knows."""
    return Encoder(path)


def encode_shards(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Shards of the documents of each partition, in the order in which they come.

    A null text counts as empty.  The id 0 ends every document.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = encoder_for(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size, end = 0, np.array([END], dtype="<u4").tobytes()

        def shard() -> pd.DataFrame:
            sizes = np.array([len(t) // 4 for t in texts], dtype=np.int64)
            s = compress(np.frombuffer(b"".join(texts), dtype="<u4"), sizes, encoder.size)
            wide = bool(s.first + len(s.rules) > 1 << 16)
            return pd.DataFrame([{
                "part": part, "number": number, "ids": size, "first": s.first, "doc_ids": doc_ids, "sizes": s.sizes,
                "rules": s.rules.astype("<u4").tobytes(), "lengths": s.lengths.astype("<u4").tobytes(),
                "symbols": s.symbols.astype("<u4" if wide else "<u2").tobytes(), "wide": wide}])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(encoder.encode(text or "") + end)
                size += len(texts[-1]) // 4
                if size >= SHARD_IDS:
                    yield shard()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if texts:
            yield shard()

    return docs.select("doc_id", "text").mapInPandas(encode, SHARDS)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, sort: bool = True) -> None:
    """Write the ids of all documents by ascending ``doc_id``, or in the order in which they are stored."""
    docs = docs.select("doc_id", "text")
    if sort:
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        docs = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    encode_shards(docs, tokenizer).write.parquet(path)


def read_shard(row: dict) -> Shard:
    symbols = np.frombuffer(row["symbols"], dtype="<u4" if row["wide"] else "<u2")
    return Shard(row["first"], np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2),
                 np.frombuffer(row["lengths"], dtype="<u4").astype(np.int64), symbols, np.asarray(row["sizes"]))


def read_documents(shards: DataFrame) -> DataFrame:
    """Decode written shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids"))  # one row for each writing task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("part", "number", F.coalesce(F.sum("ids").over(inside), F.lit(0)).alias("own")).join(
        parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("earlier")), "part").select(
        "part", "number", (F.col("own") + F.col("earlier")).alias("start"))
    # Stored, so that Spark knows how small it is and leaves the shards where they are.
    places = Workspace(shards.sparkSession, "shard-places").save(places, "places")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                shard = read_shard(row)
                ids = expand(shard)
                lengths = np.append(np.ones(shard.first, dtype=np.int64), shard.lengths)[shard.symbols]
                ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(shard.sizes))]
                yield pd.DataFrame({
                    "doc_id": pd.array(row["doc_ids"], dtype="Int64"), "start": row["start"] + ends[:-1], "n_tokens": np.diff(ends),
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]})

    return shards.join(places, ["part", "number"]).mapInPandas(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
