"""BPE encoding that reuses chunks shared by documents.

A rolling hash over the text picks the places where chunks end, so equal passages are
cut into equal chunks wherever they stand. A worker encodes each chunk once and looks
it up from then on; a new chunk is put together from words seen before, if the
tokenizer treats words apart. Where two chunks meet, the text around the joint is
encoded again. If its tokens aren't those of the chunks, the chunks are joined and
encoded as one, until all joints agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import hidden, small_batches
from rivulet.llm.words import utf8

#: Letters and the punctuation after them. No tokenizer that treats words apart joins
#: these; an apostrophe or the signs of special tokens may belong to what is before.
STEM = re.compile(rb"([A-Za-z\x80-\xFF]*[A-Za-z])([!#$%&()*+,./:;=?@][^|]*)?")

#: Letters that are one word for every tokenizer: a to z and those of western Europe.
PLAIN = re.compile(rb"(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF])+")

#: Bytes that the rolling hash looks at, and how rare it makes a cut among spaces.
WINDOW, ONE_IN = 8, 256
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class Recent:
    """A lookup table that forgets what wasn't used lately.

    It takes about ``size`` bytes twice over.
    """

    #: What an entry takes besides the bytes of its key and value.
    ENTRY = 150

    def __init__(self, make: Callable[[list[bytes]], list[bytes]], size: int):
        self.make, self.size, self.held = make, size, 0
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def look_up(self, keys: list[bytes]) -> list[bytes]:
        """The values of the keys; absent ones are made together."""
        found = [*map(self.new.get, keys)]
        if None not in found:
            return found
        if self.held > self.size:
            self.old, self.new, self.held = self.new, {}, 0
        absent = [*set(keys).difference(self.new)]
        known = {k: v for k, v in zip(absent, map(self.old.get, absent), strict=True) if v is not None}
        made = [k for k in absent if k not in known] if known else absent
        known.update(zip(made, self.make(made), strict=True))
        self.held += sum(map(len, known)) + sum(map(len, known.values())) + self.ENTRY * len(known)
        self.new.update(known)
        return [*map(self.new.get, keys)]


def cuts(text: bytes) -> list[int]:
    """Where chunks begin: at single spaces chosen by the bytes before them."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= WINDOW + 1:
        return [0]
    space = _IS_SPACE[data]
    at = np.flatnonzero(space[WINDOW:-1] & ~space[WINDOW - 1:-2] & ~space[WINDOW + 1:]) + WINDOW
    rolled = np.zeros(len(at), np.uint64)
    for i in range(1, WINDOW + 1):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + data[at - i] + np.uint64(1)
    return [0, *at[(rolled >> np.uint64(32)) % np.uint64(ONE_IN) == 0].tolist()]


class ChunkEncoder:
    """Encodes texts with a tokenizer file; ids are little-endian unsigned 32-bit."""

    def __init__(self, file: str, words: int = 30_000_000, chunks: int = 10_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_wise = self.same_apart(" \n", ["It's", "2x", "(é)", "\u0301a", "..."])
        self.stem_wise = self.word_wise and self.same_apart("", ["Ab", ".", "é", "%%%", "x", "!!"])
        self.lowers = len(set(self.encode_apart([b"ABCXYZ", b"abcxyz"]))) == 1
        vocabulary = self.tokenizer.get_vocab()
        self.spelt = dict(zip(vocabulary.values(), vocabulary, strict=True))
        self.ends = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.plain = self.plain_tokenizer()
        self.stems = Recent(self.encode_stems, words)
        self.words = Recent(self.encode_words, words)
        self.chunks = Recent(self.encode_chunks, chunks)

    def encode_apart(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def same_apart(self, between: str, parts: list[str]) -> bool:
        whole = self.encode_apart([between.join(parts).encode()])[0]
        return whole == b"".join(self.encode_apart([p.encode() for p in parts]))

    def plain_tokenizer(self) -> "Tokenizer | None":
        """The same merges without the steps that plain words pass unchanged, if they do
        and if tokens tell where words end."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        out = Tokenizer(self.tokenizer.model)
        out.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        tried = "a straße élan xylophone übermäßig ñandú q"
        same = [t.encode(tried, add_special_tokens=False).ids for t in (out, self.tokenizer)]
        return out if self.stem_wise and same[0] == same[1] and self.ends[same[0]].sum() == len(tried.split()) else None

    def encode_stems(self, stems: list[bytes]) -> list[bytes]:
        """Plain words are encoded as one text and told apart by the tokens that end a word."""
        plain = [s for s in stems if PLAIN.fullmatch(s)] if self.plain else []
        found = {}
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            ids = np.array(self.plain.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) == len(part):
                data = ids.tobytes()
                found.update(zip(part, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))
        rest = [s for s in stems if s not in found]
        found.update(zip(rest, self.encode_apart(rest), strict=True))
        return [found[s] for s in stems]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Many new words are known ones with other capitals or punctuation."""
        if not self.stem_wise:
            return self.encode_apart(words)
        parts, tails = [], []
        for found, word in zip(map(STEM.fullmatch, words), words, strict=True):
            stem, tail = found.groups() if found else (word, None)
            parts.append(stem.lower() if found and self.lowers else stem)
            tails.append(tail or b"")
        ids = self.stems.look_up(parts + [*set(tails)])
        ends = dict(zip([*set(tails)], ids[len(parts):], strict=True))
        return [*map(bytes.__add__, ids, map(ends.get, tails))]

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        if not self.word_wise:
            return self.encode_apart(chunks)
        words = [c.split() for c in chunks]
        ids = iter(self.words.look_up([*chain.from_iterable(words)]))
        return [b"".join(islice(ids, len(w))) for w in words]

    def joints_agree(self, joints: list[tuple[bytes, bytes]]) -> list[bool]:
        """Whether the words at each joint give the same tokens together and apart."""
        ends = [(left[max(left.rfind(b" "), left.rfind(b"\n"), 0):], right[:1] + right[1:].split(None, 1)[0]) for left, right in joints]
        parts = self.encode_apart([part for tail, head in ends for part in (tail + head, tail, head)])
        return [parts[i] == parts[i + 1] + parts[i + 2] for i in range(0, len(parts), 3)]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text. Texts of about a megabyte are worked on together."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size > 1_000_000:
                yield from self.encode_together(part)
                part, size = [], 0
        yield from self.encode_together(part)

    def encode_together(self, texts: list[bytes]) -> list[bytes]:
        """What is new in any of the texts is encoded at once."""
        parts = []
        for text in texts:
            starts = cuts(text)
            parts.append([text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)])
        while True:
            joints = [(i, at) for i, chunks in enumerate(parts) for at in range(1, len(chunks))]
            pairs = [(parts[i][at - 1], parts[i][at]) for i, at in joints]
            wrong = [joint for joint, agrees in zip(joints, self.joints_agree(pairs), strict=True) if not agrees]
            for i, at in reversed(wrong):
                parts[i][at - 1:at + 1] = [parts[i][at - 1] + parts[i][at]]
            if not wrong:
                break
        ids = iter(self.chunks.look_up([*chain.from_iterable(parts)]))
        return [b"".join(islice(ids, len(chunks))) for chunks in parts]

    def decode(self, rows: list[bytes]) -> Iterator[str]:
        """The text of each row of ids."""
        for row in rows:
            ids = np.frombuffer(row, "<u4").tolist()
            # Without a decoder, the library joins the tokens by spaces.
            yield self.tokenizer.decode(ids, skip_special_tokens=False) if self.tokenizer.decoder else " ".join([self.spelt[i] for i in ids])

    def forget(self) -> None:
        """Empty the tables. Worker processes live on for other tasks, which need the memory."""
        for table in (self.stems, self.words, self.chunks):
            table.new, table.old, table.held = {}, {}, 0
        pa.default_memory_pool().release_unused()


@cache
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One per worker process, since reading the file takes a while."""
    return ChunkEncoder(tokenizer_file)



def tokens(text: Column, tokenizer_file: str) -> Column:
    """A struct of ``ids``, the token ids of each whole text as little-endian unsigned 32-bit
    integers, and ``decoded``, the text that they stand for, special tokens included.

    The ids are those of the tokenizers library without added special tokens,
    truncation and padding. A null text counts as empty and has no ids. The file must
    be at the same path on every machine.
    """
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_file)
        try:
            for texts in batches:
                ids = list(encoder.encode(utf8(texts)))
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())], names=["ids", "decoded"])
        finally:
            encoder.forget()

    make.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(make, "struct<ids: binary, decoded: string>")(text)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ids, n_tokens and ``decoded``, the text that the ids stand for.

    Columns of these names are replaced. Every row stays, repeated rows too.
    """
    (made,) = hidden(docs, "tokens")
    kept = small_batches(docs).withColumn(made, tokens(docs[text], tokenizer_file))
    return kept.withColumns({"ids": F.col(f"{made}.ids"), "n_tokens": F.floor(F.length(f"{made}.ids") / 4), "decoded": F.col(f"{made}.decoded")}).drop(made)
