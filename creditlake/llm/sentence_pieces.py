"""SentencePiece encoding and decoding with numpy, for byte-pair models with byte fallback.

A text is cut into units, a run of blanks with the word after it, which no piece crosses.  All new
units of equal length advance together: a rolling hash gives the hash of every two neighbouring parts
joined, sorted piece hashes tell which of them are pieces, and the best piece of each unit (the
leftmost among equals) is merged, until none is left.  A byte-pair model defines its result by this
order of merges, which a best path over piece scores would not give.

Odd input: a NULL text counts as empty and has no ids; characters that no piece covers become byte
pieces, so decoding returns every text exactly; units longer than ``LONGEST`` characters merge by a
queue, in time that grows little faster than their length.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditlake.llm.hashing import U, blocks, mix
from creditlake.llm.texts import documents
from creditlake.llm.tokenizing import read_local

BLANK = "▁"
UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
LONGEST = 128
REMEMBERED = 1 << 19
BASE = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]


class PieceCoder:
    """Encodes and decodes texts with the pieces and scores of a model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        pieces = [source.id_to_piece(i) for i in ids]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.as_bytes, plain = [], []
        for i in ids:
            if source.is_byte(i):
                self.byte_ids[int(pieces[i][1:-1], 16)] = i
                self.as_bytes.append(bytes([int(pieces[i][1:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                self.as_bytes.append(b"")
            else:
                plain.append(i)
                self.as_bytes.append(pieces[i].replace(BLANK, " ").encode())
        if any(re.search(f"[^{BLANK}]{BLANK}", pieces[i]) for i in plain):
            raise ValueError("a piece of this model goes on after a word's end")
        self.up = np.cumprod(np.full(LONGEST + 1, BASE, dtype=U))
        self.down = np.cumprod(np.full(LONGEST + 1, pow(BASE, -1, 1 << 64), dtype=U))
        self.ids_of = {pieces[i]: i for i in plain}
        self.score_of = {pieces[i]: source.get_score(i) for i in plain}
        short = [p for p in self.ids_of if len(p) <= LONGEST]
        hashes = np.array([(self._sums(self._codes([p]))[:, -1] * self.down[:1])[0] for p in short], dtype=U)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([self.ids_of[p] for p in short], dtype=np.int32)[order]
        self.scores = np.array([self.score_of[p] for p in short], dtype=np.float64)[order]
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _codes(units: list[str]) -> np.ndarray:
        """Code points, a row for each of the equally long units."""
        return np.frombuffer("".join(units).encode("utf-32-le"), dtype="<u4").reshape(len(units), -1)

    def _sums(self, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=U)
        np.cumsum(mix(codes.astype(U) + U(1)) * self.up[: codes.shape[1]], axis=1, out=sums[:, 1:])
        return sums

    def _look_up(self, sums: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in the sorted pieces of what lies between ``starts`` and ``ends`` in ``rows``, or -1."""
        h = (sums[rows, ends] - sums[rows, starts]) * self.down[starts]
        k = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return np.where(self.hashes[k] == h, k, -1)

    def _pair_scores(self, sums: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        k = self._look_up(sums, rows, starts, ends)
        return np.where(k >= 0, self.scores[k], -np.inf)

    def _merge_equal(self, units: list[str]) -> None:
        """Encodes equally long units together; a merge changes the scores of its two neighbours alone."""
        sums, rows = self._sums(self._codes(units)), np.arange(len(units))
        bounds = np.tile(np.arange(len(units[0]) + 1), (len(units), 1))
        scores = self._pair_scores(sums, rows[:, None], bounds[:, :-2], bounds[:, 2:])
        while len(rows):
            pairs = scores.shape[1]
            best = np.argmax(scores, axis=1) if pairs else np.zeros(len(rows), dtype=np.int64)
            merging = scores[np.arange(len(rows)), best] > -np.inf if pairs else np.zeros(len(rows), dtype=bool)
            if not merging.all():
                self._remember(units, sums, rows[~merging], bounds[~merging])
                rows, bounds, scores, best = rows[merging], bounds[merging], scores[merging], best[merging]
            if not len(rows):
                return
            each = np.arange(len(rows))
            left = np.ones(bounds.shape, dtype=bool)
            left[each, best + 1] = False
            bounds = bounds[left].reshape(len(rows), pairs + 1)
            left = np.ones(scores.shape, dtype=bool)
            left[each, best] = False
            scores = scores[left].reshape(len(rows), pairs - 1)
            for pair in (best - 1, best):
                i = np.flatnonzero((pair >= 0) & (pair < pairs - 1))
                k = pair[i]
                scores[i, k] = self._pair_scores(sums, rows[i], bounds[i, k], bounds[i, k + 2])

    def _remember(self, units: list[str], sums: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Keeps the ids of units whose parts are final."""
        found = self._look_up(sums, rows[:, None], bounds[:, :-1], bounds[:, 1:])
        whole = (found >= 0).all(axis=1)
        ids, size = self.ids[found[whole]].tobytes(), self.ids.itemsize * found.shape[1]
        self.known.update((units[row], ids[k * size : (k + 1) * size]) for k, row in enumerate(rows[whole].tolist()))
        for row, parts in zip(rows[~whole].tolist(), bounds[~whole].tolist()):
            self.known[units[row]] = self._join([units[row][a:b] for a, b in zip(parts[:-1], parts[1:])])

    def _join(self, parts: list[str]) -> bytes:
        out = [np.array([self.ids_of[p]], np.int32) if p in self.ids_of else self.byte_ids[np.frombuffer(p.encode(), np.uint8)] for p in parts]
        return np.concatenate(out).tobytes()

    def _merge_long(self, unit: str) -> bytes:
        """The same merges for one unit, by a queue of neighbouring parts."""
        end = list(range(1, len(unit) + 1))
        before = list(range(-1, len(unit) - 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(a: int) -> None:
            b = end[a]
            if b < len(unit) and (score := self.score_of.get(unit[a : end[b]])) is not None:
                heapq.heappush(queue, (-score, a, b, end[b]))

        for a in range(len(unit)):
            offer(a)
        while queue:
            _, a, b, c = heapq.heappop(queue)
            if end[a] != b or end[b] != c:
                continue
            end[a], end[b] = c, -1
            if c < len(unit):
                before[c] = a
                offer(a)
            if before[a] >= 0:
                offer(before[a])
        parts, a = [], 0
        while a < len(unit):
            parts.append(unit[a : end[a]])
            a = end[a]
        return self._join(parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        units = [UNIT.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        by_length = defaultdict(list)
        for unit in set().union(*units).difference(self.known):
            by_length[len(unit)].append(unit)
        for length, new in by_length.items():
            if length > LONGEST:
                self.known.update((unit, self._merge_long(unit)) for unit in new)
            else:
                self._merge_equal(new)
        return [b"".join(map(self.known.__getitem__, found)) for found in units]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.as_bytes.__getitem__, ids.tolist())).decode("utf-8", errors="replace")[1:]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` per row of ``docs``; the model is read here and sent to the tasks."""
    model = docs.sparkSession.sparkContext.broadcast(read_local(model_path, "rb"))

    def encode(batches: Batches) -> Batches:
        coder = None
        for block in blocks(batches, "text"):
            coder = coder or PieceCoder(model.value)
            found = [np.frombuffer(x, np.int32) for x in coder.encode(block.column("text").fill_null("").to_pylist())]
            sizes = np.array([len(x) for x in found])
            ids = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(found))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()), "ids": ids, "decoded": [coder.decode(x) for x in found]})

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids and the text that they decode to."""
    return encode_documents(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
