"""Token ids of a corpus in compressed files, in the order of the documents' keys.

File layout: the magic bytes; blocks of coded tokens; a footer with the frequency table that
all blocks share, one checkpoint per block (place, sizes, first token, checksum) and the
documents' keys and lengths; the footer's length; the magic bytes again. Any block can be
decoded without the others.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.rans import Frequencies
from tessera.llm.stages import new_file, stored_file
from tessera.sources.sinks import settle

MAGIC = b"TOKRANS1"
BLOCK_TOKENS = 1 << 19
FILE_TOKENS = 1 << 22
# So many words, about 30 MB, are kept twice over: the newest and those before them.
_CACHED_WORDS = 150_000
# White space other than a single space or line break between words, over which tokenizers may merge.
_OTHER_SPACE = ("\0", "  ", "\n\n", " \n", "\n ", *map(chr, [
    9, 11, 12, 13, 28, 29, 30, 31, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Byte-level tokenizers cut a word of Latin letters from the ASCII punctuation after it.
_PUNCTUATION = string.punctuation
_LATIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies write a byte without a visible Latin-1 character as one from U+0100 on.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or b >= 161 and b != 173)]
_BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(_UNSEEN)}
_SPACE = chr(_BYTE_CHARACTERS[32])


class _Words(dict):
    """Token ids of words, learnt when first asked for. Words not asked for in a while are forgotten."""

    def __init__(self, learn: Callable[[str], bytes]) -> None:
        super().__init__()
        self.learn, self.before = learn, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        self[word] = ids = self.learn(word) if ids is None else ids
        return ids

    def trim(self) -> None:
        if len(self) > _CACHED_WORDS:
            self.before = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, asking it only once for each new word.

    The tokenizer never merges across a single space or line break between two words, so a
    text's ids are those of its space-led words in a row. New words of Latin letters go to the
    tokenizer's model at once, as there is nothing left to split. Texts with other white space
    or with special tokens go to the tokenizer whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words, self.endings = _Words(self._learn), _Words(self._ids)
        # The shortcut holds for tokenizers that split a probe text the same way.
        probe = "Ab cd, ef.\nGh 12 i's\nj été?!"
        self.by_word = self._by_word(probe) == self._ids(probe)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, word: str) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if not _LATIN.fullmatch(letters):
            return self._ids(word)
        written = (letters.replace(" ", _SPACE) if letters.isascii()
                   else letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
        return array("I", [t.id for t in self.split(written)]).tobytes() + self.endings[word[len(letters):]]

    def _by_word(self, text: str) -> bytes:
        words = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        return b"".join(map(self.words.__getitem__, words))

    def _is_plain(self, text: str) -> bool:
        """Whether the text has only single spaces or line breaks between words, and no special tokens."""
        return text[:1] not in (" ", "\n") and text[-1:] not in (" ", "\n") and not any(
            s in text for s in _OTHER_SPACE) and not any(s in text for s in self.special)

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        self.words.trim()
        self.endings.trim()
        return np.frombuffer((self._by_word if self.by_word and self._is_plain(text) else self._ids)(text), np.uint32)


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder, kept with its words from task to task."""
    return WordEncoder(definition)


def write_file(out, keys: pa.Array, docs: list[np.ndarray]) -> None:
    """Writes one file of documents."""
    tokens = np.concatenate(docs)
    table = Frequencies.of(tokens)
    out.write(MAGIC)
    place, blocks = len(MAGIC), []
    for first in range(0, len(tokens), BLOCK_TOKENS):
        block = tokens[first:first + BLOCK_TOKENS]
        states, words = table.encode(block)
        data = states.tobytes() + words.tobytes()
        out.write(data)
        blocks.append({"place": place, "states": len(states), "words": len(words), "first": first,
                       "tokens": len(block), "crc32": zlib.crc32(block.astype("<u4").tobytes())})
        place += len(data)
    sink = pa.BufferOutputStream()
    parts = [pa.table({"symbol": table.symbols, "share": table.shares}), pa.Table.from_pylist(blocks),
             pa.table({"key": keys, "tokens": pa.array([len(d) for d in docs], pa.int64())})]
    for part in parts:
        with pa.ipc.new_stream(sink, part.schema) as writer:
            writer.write_table(part)
    footer = sink.getvalue().to_pybytes()
    out.write(footer + struct.pack("<Q", len(footer)) + MAGIC)


@dataclass
class TokenFile:
    """An open file: its frequency table, block checkpoints and documents."""

    file: object
    table: Frequencies
    blocks: list[dict[str, int]]
    docs: pa.Table

    @classmethod
    def open(cls, file) -> TokenFile:
        size = file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC or file.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        length = struct.unpack("<Q", tail[:8])[0]
        source = pa.BufferReader(file.read_at(length, size - 16 - length))
        shares, blocks, docs = (pa.ipc.open_stream(source).read_all() for _ in range(3))
        symbols, counts = (shares.column(i).to_numpy() for i in range(2))
        return cls(file, Frequencies(symbols, counts, int(counts.sum()).bit_length() - 1), blocks.to_pylist(), docs)

    def block(self, number: int) -> np.ndarray:
        """The tokens of one block, checked against its checksum."""
        b = self.blocks[number]
        data = self.file.read_at(b["states"] * 8 + b["words"] * 4, b["place"])
        tokens = self.table.decode(b["tokens"], np.frombuffer(data, np.uint64, b["states"]),
                                   np.frombuffer(data, np.uint32, b["words"], b["states"] * 8))
        if zlib.crc32(tokens.astype("<u4").tobytes()) != b["crc32"]:
            raise ValueError(f"block {number} is damaged")
        return tokens

    def documents(self) -> Iterator[np.ndarray]:
        """The tokens of each document in turn, holding one block and the document begun."""
        held, number = np.empty(0, np.uint32), 0
        for length in self.docs.column("tokens").to_pylist():
            parts = [held]
            while sum(map(len, parts)) < length:
                parts.append(self.block(number))
                number += 1
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield held[:length]
            held = held[length:]


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """Encodes all texts, ends each with ``end_id``, and lists the files: file, start, tokens.

    Files follow each other in ascending key order, rows without a key first; ``start`` is
    the number of tokens in earlier files. A missing text is an empty one. Rows that repeat
    a key are stored one after another. ``definition`` is the tokenizer's JSON text. Only
    listed files count, whatever a lost task left behind.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        part, numbers = TaskContext.get().partitionId(), itertools.count()
        keys, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            with new_file(folder, ".tokens") as (uri, out):
                write_file(out, pa.concat_arrays(keys), held)
            return pa.RecordBatch.from_pydict({"part": [part], "number": [next(numbers)], "file": [uri],
                                               "tokens": [size]})

        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [encoder.encode(t.as_py() or "") for t in rows.column(1)]
                held += [np.append(i, np.uint32(end_id)) for i in ids]
                keys.append(rows.column(0))
                size += sum(len(i) + 1 for i in ids)
                if size >= FILE_TOKENS:
                    yield flush()
                    keys, held, size = [], [], 0
        if held:
            yield flush()

    ordered = docs.select(key, text).repartitionByRange(F.col(key).asc_nulls_first()).sortWithinPartitions(
        F.col(key).asc_nulls_first())
    files = settle(ordered.mapInArrow(write, "part long, number long, file string, tokens long"), "token_files")
    before = F.sum("tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return settle(files.select("file", F.coalesce(before, F.lit(0)).alias("start"), "tokens"), "token_files")


def read_token_files(files: DataFrame, key: str = "doc_id", key_type: str = "long",
                     with_tokens: bool = False) -> DataFrame:
    """The documents of the listed files: key, start, n_tokens, ids_crc32 and, if asked for, tokens."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with stored_file(uri) as file:
                    stored = TokenFile.open(file)
                    keys, documents, first = stored.docs.column("key").combine_chunks(), stored.documents(), 0
                    while group := list(itertools.islice(documents, 2000)):
                        sizes = [len(d) for d in group]
                        starts = start + np.cumsum([0] + sizes)
                        columns = [keys.slice(first, len(group)), pa.array(starts[:-1], pa.int64()),
                                   pa.array(sizes, pa.int64()),
                                   pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in group], pa.int64())]
                        names = [key, "start", "n_tokens", "ids_crc32"]
                        if with_tokens:
                            columns.append(pa.array([d.astype(np.int32) for d in group], pa.list_(pa.int32())))
                            names.append("tokens")
                        yield pa.RecordBatch.from_arrays(columns, names)
                        first, start = first + len(group), int(starts[-1])

    schema = f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens
    return files.select("file", "start").repartition(max(1, min(files.count(), 10_000))).mapInArrow(read, schema)
