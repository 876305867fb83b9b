"""Tokenised documents packed into training sequences of fixed length.

Each task tokenises its documents and packs them as they come, so no text or
token is shuffled. Packing is bounded-space online best-fit: a fixed number of
sequences is open; a piece goes where it leaves the least free space, and when a
new sequence is needed the fullest open one closes. The pieces of a few thousand
documents at a time are placed longest first, which fills sequences almost fully.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import python_ready
from pricegrid.llm.word_hashes import text_slices

CACHED_BYTES = 80_000_000  # a worker's word cache starts anew beyond this
ENTRY_BYTES = 200  # of a cached word, besides its letters and ids
WORDS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 2048  # texts tokenised together, whose pieces are placed longest first
_MARKS = string.punctuation.replace("'", "")


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that lower-cases, drops white space and marks word ends.

    With such a tokenizer the ids of a text are those of its white-space-separated
    words, one after another, so each distinct word is tokenised once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.cached = 0

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of strings without white space; lower-case words go through in one call and are told apart by their end marks."""
        plain = [p for p in parts if p.isalpha() and p.islower()]
        found: dict[str, bytes] = {}
        for at in range(0, len(plain), WORDS_AT_ONCE):
            words = plain[at : at + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                data, begin = ids.tobytes(), 0
                for word, end in zip(words, (4 * ends).tolist(), strict=True):
                    found[word] = data[begin:end]
                    begin = end
        rest = [p for p in parts if p not in found]
        for part, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            found[part] = np.array(encoded.ids, "<u4").tobytes()
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none.

        Texts that hold a special token, in whatever case, go to the tokenizer as they are.
        """
        texts = texts.cast(pa.string()).fill_null("")
        whole = pa.array(np.zeros(len(texts), bool))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token, ignore_case=True))
        ids = self._encode_words(pc.if_else(whole, "", texts))
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            ids[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        used = split.flatten().dictionary_encode()
        words = used.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [w for w in words if w not in self.words]
        if self.cached > CACHED_BYTES:
            self.words.clear()
            self.cached, missing = 0, words
        stems = [word.rstrip(_MARKS) for word in missing]
        # Letters that become several when lower-cased may end in a mark, which takes what follows with it.
        stems = [stem if stem.lower().isalpha() else word for stem, word in zip(stems, missing, strict=True)]
        marks = [word[len(stem) :] for stem, word in zip(stems, missing, strict=True)]
        encoded = self._encode_parts({*stems, *marks} - {""})
        encoded[""] = b""
        found = [encoded[stem] + encoded[mark] for stem, mark in zip(stems, marks, strict=True)]
        self.words.update(zip(missing, found, strict=True))
        self.cached += ENTRY_BYTES * len(missing) + sum(map(len, missing)) + sum(map(len, found))
        of_word = [self.words[w] for w in words]
        known = np.frombuffer(b"".join(of_word), "<u4")
        lengths = np.fromiter(map(len, of_word), np.int64, len(of_word)) // 4
        index = used.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths[index])))
        shift = (np.cumsum(lengths) - lengths)[index] - ends[:-1]
        ids = known[np.arange(ends[-1]) + np.repeat(shift, lengths[index])].tobytes()
        bounds = (4 * ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


class BestFit:
    """Places pieces into sequences of ``size`` tokens, at most ``open_bins`` of them open at once."""

    def __init__(self, size: int, open_bins: int, first_id: int = 0):
        self.size, self.open_bins, self.next_id = size, open_bins, first_id
        self.free = 0  # bit f is set while an open sequence has f free tokens
        self.bins: dict[int, list[int]] = {}
        self.count = 0

    def _take(self, free: int) -> int:
        ids = self.bins[free]
        taken = ids.pop()
        if not ids:
            del self.bins[free]
            self.free ^= 1 << free
        self.count -= 1
        return taken

    def place(self, length: int) -> tuple[int, int]:
        """(sequence id, offset) of a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.bins.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.size - free


_tokenizers: dict[int, WordTokenizer] = {}


def _pack(definition, size: int, open_bins: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = _tokenizers.setdefault(hash(definition.value), None) or WordTokenizer(definition.value)
        _tokenizers[hash(definition.value)] = tokenizer
        bins = BestFit(size, open_bins, TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches, 1):
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                cut = []
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1)), strict=True):
                    ids += b"\0\0\0\0"
                    cut += [(doc, k, start, ids[4 * start : 4 * (start + size)]) for k, start in enumerate(range(0, len(ids) // 4, size))]
                cut.sort(key=lambda piece: len(piece[3]), reverse=True)
                rows = [(doc, k, start, len(ids) // 4, zlib.crc32(ids), *bins.place(len(ids) // 4)) for doc, k, start, ids in cut]
                names = ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
                out = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                if with_ids:
                    ends = np.cumsum([0, *(row[3] for row in rows)]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(piece[3] for piece in cut), "<i4")))
                yield pa.RecordBatch.from_arrays(out, names=[*names, "ids"][: len(out)])

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, open_bins: int = 1024, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset and, if asked for, its token ids.

    A document is its token ids and a closing id 0; a null or blank text is the
    closing id alone. Only documents longer than ``size`` are cut, into pieces of
    ``size``; the last may be shorter. Rows that repeat are packed each on its own.
    ``tokenizer_file`` is the JSON definition of a tokenizer that lower-cases and
    drops white space; the driver reads it and sends it to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint" + ", ids array<int>" * with_ids
    packed = python_ready(docs).select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(_pack(definition, size, open_bins, with_ids), schema)
    return packed.withColumnRenamed("id", id_col)
