"""Sampled SentencePiece segmentations, the same on every run, and their decoding.

The pieces that match a text form a lattice. Going forward, each place gets the
total weight of all segmentations up to it (forward filtering); going backward
from the end, pieces are drawn in proportion to the weight of what leads to them
(backward sampling). That draws a segmentation with exactly the probability that
its pieces' weights give it. Random numbers come from a hash of the row's key, so a
row's segmentation doesn't depend on partitions, retries or other rows.

No piece crosses the start of a word, so the forward pass is done once for each
distinct word of a batch, for all of them together in numpy. A long run without
spaces is one lattice too, which is computed in steps of bounded size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import python_ready
from pricegrid.llm.word_hashes import mix, text_slices

SPACE = 0x2581  # the sign that stands for a space in pieces
BYTE = 0x110000  # symbols from here on are single bytes of characters that no piece has
WORD_SYMBOLS = 32  # longer words are computed one by one
STEP_SYMBOLS = 4096  # places of a long word whose pieces are in memory at a time
PART_SYMBOLS = 2_000_000  # symbols of other words that are computed together
SLOT_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any run of symbols can be read, and what scales a run to its start."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(mix(symbols.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(symbols)), out=sums[1:])
    return sums, _powers(_INVERSE, len(symbols) + 1)


class PieceSampler:
    """Samples from the pieces of a SentencePiece model.

    A piece's weight falls with its rank by score, as 1 / rank ** ``sharpness`` (word
    pieces are distributed about like that, and the scores of merge-based models
    are ranks, not probabilities).
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        keys, ids, self.bytes = [], [], [b""] * count
        for i in range(count):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                keys.append([BYTE + self.bytes[i][0]])
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                continue
            else:
                self.bytes[i] = piece.replace(chr(SPACE), " ").encode()
                keys.append([ord(c) for c in piece])
            if SPACE in keys[-1][1:] and set(keys[-1]) != {SPACE}:
                raise ValueError("the model has pieces that go on into the next word")
            ids.append(i)
        if len({tuple(k) for k in keys if k[0] >= BYTE}) < 256:
            raise ValueError("the model has no piece for every byte, so its segmentations could lose text")
        self.longest = max(map(len, keys))
        self.known = np.zeros(BYTE + 256, bool)
        self.known[[k[0] for k in keys if len(k) == 1]] = True
        # Pieces first, then the beginnings of pieces that are none themselves: a run of symbols that is neither can't grow into a piece.
        whole = {tuple(k) for k in keys}
        runs = keys + [list(k) for k in {tuple(k[:n]) for k in keys for n in range(1, len(k))} - whole]
        lengths = np.array([len(k) for k in runs])
        starts = np.cumsum(lengths) - lengths
        sums, scale = _sums(np.array([s for k in runs for s in k]))
        self.hashes = mix((sums[starts + lengths] - sums[starts]) * scale[starts])
        self.ids, self.sizes = np.array(ids, np.int32), lengths[: len(ids)]
        rank = np.empty(len(ids))
        rank[np.argsort([-processor.get_score(i) for i in ids], kind="stable")] = np.arange(len(ids))
        self.weights = (1 / (rank + 2)) ** sharpness
        # A hash table: the first run of each slot, and the next one with the same slot.
        self.slots, self.next = np.full(1 << SLOT_BITS, -1, np.int32), np.full(len(runs), -1, np.int32)
        for k, slot in enumerate((self.hashes >> np.uint64(64 - SLOT_BITS)).tolist()):
            self.next[k], self.slots[slot] = self.slots[slot], k
        self.lengths = np.array([len(b) for b in self.bytes])
        self.flat, self.starts = np.frombuffer(b"".join(self.bytes), np.uint8), np.cumsum(self.lengths) - self.lengths

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece or beginning of a piece with each hash, or -1."""
        found = self.slots[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        wrong = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        while len(wrong):
            found[wrong] = self.next[found[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.hashes[found[wrong]] != hashes[wrong])]
        return found

    def symbols(self, text: str) -> np.ndarray:
        """Characters, spaces as their sign, and characters without a piece as the bytes of their UTF-8 form."""
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        known = self.known[chars] & (chars != SPACE)
        chars = np.where(chars == 32, SPACE, chars)
        plain = known | (chars == SPACE) & (np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        if plain.all():
            return chars
        size = np.where(plain, 1, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000))
        at = np.repeat(np.arange(len(chars)), size)
        k = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
        code, n = chars[at], size[at]
        part = code >> (6 * (n - 1 - k))
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[n] | part
        return np.where(plain[at], code, BYTE + np.where(k == 0, lead, 0x80 | part & 0x3F))

    def _edges(self, sums: np.ndarray, scale: np.ndarray, source: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nodes between which each piece fits, and the piece. A node stands before the symbol ``source`` and has ``left`` more after it."""
        open_, edges = np.arange(len(source)), []
        for n in range(1, self.longest + 1):
            open_ = open_[left[open_] >= n]
            at = source[open_]
            found = self._find(mix((sums[at + n] - sums[at]) * scale[at]))
            open_, found = open_[found >= 0], found[found >= 0]
            hit = found < len(self.ids)
            edges.append((open_[hit], open_[hit] + n, found[hit]))
        begin, end, piece = (np.concatenate(c) for c in zip(*edges, strict=True))
        return begin, end, piece

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each text: all piece ids in one array, and where each text's begin (one entry more)."""
        none = np.zeros(0, np.int32)
        parts = [np.concatenate([none, *(self.symbols(t[i : i + PART_SYMBOLS]).astype(np.int32) for i in range(0, len(t), PART_SYMBOLS))]) for t in texts]
        symbols = np.concatenate([none, *parts])
        ends = np.cumsum([0, *map(len, parts)])
        begin = symbols == SPACE
        begin[1:] &= symbols[:-1] != SPACE
        begin[ends[:-1][ends[:-1] < len(symbols)]] = True
        start = np.flatnonzero(begin)
        length = np.diff(start, append=len(symbols))
        text = np.searchsorted(ends, start, side="right") - 1
        seed = mix(seeds[text] + (start - ends[text]).astype(np.uint64) * _FACTOR)
        ids, counts = [none], [np.zeros(1, np.int64)]
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(start // PART_SYMBOLS)) + 1).tolist(), len(start)]):
            if a < b:
                part = self._sample_words(symbols[start[a] : start[b - 1] + length[b - 1]], length[a:b], seed[a:b])
                ids.append(part[0])
                counts.append(part[1])
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))[np.searchsorted(start, ends)]

    def _sample_words(self, symbols: np.ndarray, length: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of words that follow each other, and how many each word has."""
        short = length <= WORD_SYMBOLS
        counts, begin = np.zeros(len(length), np.int64), np.cumsum(length) - length
        runs = {i: self._sample_run(symbols[begin[i] : begin[i] + length[i]], seed[i]) for i in np.flatnonzero(~short).tolist()}
        for i, run in runs.items():
            counts[i] = len(run)
        of_word, drawn = [], []
        if short.any():
            of_word, drawn = self._sample_short(symbols if short.all() else symbols[np.repeat(short, length)], length[short], seed[short])
            counts[short] = np.bincount(np.concatenate(of_word), minlength=int(short.sum()))
        last = np.cumsum(counts)
        ids = np.empty(last[-1], np.int32)
        for i, run in runs.items():
            ids[last[i] - len(run) : last[i]] = run
        last = last[short]
        for step, (which, piece) in enumerate(zip(of_word, drawn, strict=True)):
            ids[last[which] - 1 - step] = piece
        return ids, counts

    def _sample_run(self, symbols: np.ndarray, seed: np.uint64) -> np.ndarray:
        """The piece ids of one word of any length.

        The piece that ends at a place is drawn as soon as the weights up to there are known; the way back from the
        end follows these draws. So only the weights of the last few places are needed, and they can be scaled up together.
        """
        drawn, total = np.empty(len(symbols), np.int32), [1.0]
        for at in range(0, len(symbols), STEP_SYMBOLS):
            low = max(0, at - self.longest)
            total = total[low - at - 1 :]
            part = symbols[low : at + STEP_SYMBOLS]
            begin, end, piece = self._edges(*_sums(part), np.arange(len(part)), len(part) - np.arange(len(part)))
            order = np.argsort(end, kind="stable")
            order = order[np.searchsorted(end[order], at - low, side="right") :]
            begins, weights = begin[order].tolist(), self.weights[piece[order]].tolist()
            stops = np.searchsorted(end[order], np.arange(at - low, len(part) + 1), side="right")
            places = np.arange(at, low + len(part)).astype(np.uint64)
            chances = (mix(mix(seed + places * _FACTOR) + _FACTOR) >> np.uint64(11)) / float(1 << 53)
            chosen = []
            for (a, b), chance in zip(pairwise(stops.tolist()), chances.tolist(), strict=True):
                ways = list(accumulate(w * total[k] for w, k in zip(weights[a:b], begins[a:b], strict=True)))
                chosen.append(a + min(bisect_right(ways, chance * ways[-1]), b - a - 1))
                total.append(ways[-1])
                if ways[-1] < 1e-100:
                    total[-self.longest :] = [t * 1e100 for t in total[-self.longest :]]
            drawn[at : at + STEP_SYMBOLS] = piece[order][chosen]
        at = free = len(symbols)
        while at:  # ids take the places of draws that were read already
            piece, free = drawn[at - 1], free - 1
            at -= int(self.sizes[piece])
            drawn[free] = self.ids[piece]
        return drawn[free:].copy()

    def _sample_short(self, symbols: np.ndarray, length: np.ndarray, seed: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Draws for words of up to WORD_SYMBOLS from their last piece to the first: at each step, which words have one more, and its id."""
        start = np.cumsum(length) - length
        sums, scale = _sums(symbols)
        _, first, word = np.unique(mix((sums[start + length] - sums[start]) * scale[start]) + length.astype(np.uint64), return_index=True, return_inverse=True)

        # The lattice of every distinct word, one after another, has a node for each place in it.
        size = length[first]
        base = np.cumsum(size + 1) - size - 1
        own = np.repeat(np.arange(len(first)), size + 1)
        place = np.arange(len(own)) - base[own]
        begin, end, piece = self._edges(sums, scale, start[first][own] + place, size[own] - place)
        order = np.argsort(place[end] * len(own) + end, kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        # Forward, one place of all words at a time; ``runs`` are the edges that end at the same node.
        runs = np.flatnonzero(np.diff(end, prepend=-1))
        node, stop = end[runs], np.append(runs, len(end))
        run = np.zeros(len(own), np.int64)
        run[node] = np.arange(len(runs))
        bounds = np.searchsorted(place[node], np.arange(1, WORD_SYMBOLS + 2))
        weight, total = self.weights[piece], np.ones(len(own))
        for r, t in pairwise(bounds):
            if r < t:
                part = slice(stop[r], stop[t])
                weight[part] *= total[begin[part]]
                total[node[r:t]] = np.add.reduceat(weight[part], runs[r:t] - stop[r])
        chances = np.cumsum(weight / total[end])  # grows by one with each run

        # Backward from the end of every word of the texts, all at once.
        at, active = base[word] + length, np.arange(len(word))
        drawn, of_word = [], []
        while len(active):
            seed[active] = mix(seed[active] + _FACTOR)
            here = run[at[active]]
            chance = here + (seed[active] >> np.uint64(11)) / float(1 << 53)
            # From the longest piece, usually the likeliest, down to the one that the chance falls on.
            edge, least = stop[here + 1] - 1, stop[here]
            down = np.flatnonzero((edge > least) & (chances[edge - 1] > chance))
            while len(down):
                edge[down] -= 1
                down = down[(edge[down] > least[down]) & (chances[edge[down] - 1] > chance[down])]
            drawn.append(self.ids[piece[edge]])
            of_word.append(active)
            at[active] = begin[edge]
            active = active[place[begin[edge]] > 0]
        return of_word, drawn

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of piece ids."""
        parts = []
        for at in range(0, len(ids), PART_SYMBOLS):
            part = ids[at : at + PART_SYMBOLS]
            size = self.lengths[part]
            shift = self.starts[part] - (np.cumsum(size) - size)
            parts.append(self.flat[np.arange(size.sum()) + np.repeat(shift, size)].tobytes())
        return b"".join(parts)


_samplers: dict[tuple, PieceSampler] = {}


def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    key = (hash(model), sharpness)
    if key not in _samplers:
        _samplers[key] = PieceSampler(model, sharpness)
    return _samplers[key]


def _encode(model, sharpness: float, seed: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model.value, sharpness)
        for part in text_slices(batches, 1):
            keys = part.column(0).fill_null(-1).to_numpy().astype(np.uint64)
            ids, first = sampler.sample(part.column(1).fill_null("").to_pylist(), mix(mix(keys + np.uint64(seed)) + _FACTOR))
            texts = part.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
            same = [sampler.decode(ids[a:b]) == t for a, b, t in zip(first[:-1], first[1:], texts, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(first.astype(np.int32), ids), pa.array(same)], names=["id", "pieces", "lossless"])

    return encode


def _decode(model, sharpness: float):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model.value, sharpness)
        for batch in batches:
            texts = [sampler.decode(p.values.to_numpy()) if p.is_valid else b"" for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "text"])

    return decode


def _model(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_sampled(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, pieces, lossless): a sampled segmentation of every text, and whether decoding it gave the text back. Another ``seed`` gives others.

    Null and empty texts have no pieces. Rows with equal ids and texts get equal
    pieces. Characters that the model lacks become byte pieces, and so does the
    sign for spaces, so that decoding gives back every text exactly.
    """
    columns = python_ready(docs).select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return columns.mapInArrow(_encode(_model(docs, model_file), sharpness, seed), "id bigint, pieces array<int>, lossless boolean").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """(id, text) of encoded rows; a null array of pieces is an empty text."""
    columns = python_ready(encoded).select(F.col(id_col), "pieces")
    return columns.mapInArrow(_decode(_model(encoded, model_file), 1.0), "id bigint, text string").withColumnRenamed("id", id_col)
