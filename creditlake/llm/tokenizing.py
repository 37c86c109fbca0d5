"""Token counts, and what tokenizing whole corpora needs: pieces of text that tokenize alone.

A byte-pair tokenizer never joins a letter with white space that follows it.  Text may therefore be
cut before any white space that follows something else, and the same piece always yields the same
tokens.  A Python process tokenizes a piece once and looks it up from then on, in later tasks too.

Odd input: a NULL text counts as empty; texts of any length are cut at such places, never truncated.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from creditlake.llm.hashing import blocks
from creditlake.llm.texts import documents

#: Unicode white space, as the tokenizers' own patterns understand it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
#: Characters of a text that are looked at together, and pieces remembered at once.
STRETCH, REMEMBERED = 1 << 20, 1 << 19
LIMIT = 512

Batches = Iterator[pa.RecordBatch]


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts of about ``STRETCH`` characters that tokenize alone."""
    start = 0
    while len(text) - start > STRETCH and (cut := CUT.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Pieces:
    """Finds what ``of`` makes of each piece's token ids, tokenizing every new piece once.

    of: gets the tokenizer, the ids of many pieces in a row and where each piece begins (and the last one ends).
    """

    def __init__(self, tokenizer_json: str, of: Callable[[object, np.ndarray, np.ndarray], list]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer, self.of, self.known, self.older = Tokenizer.from_str(tokenizer_json), of, {}, {}
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def each(self, texts: list[str]) -> Iterator[Iterator[list]]:
        """For every text the values of its pieces, stretch by stretch."""
        for _, parts in groupby(self._parts(texts), itemgetter(0)):
            yield (values for _, values in parts)

    def _parts(self, texts: list[str]) -> Iterator[tuple[int, list]]:
        held, size = [], 0
        for place, text in enumerate(texts):
            for part in stretches(text):
                held.append((place, PIECE.findall(part)))
                size += len(part)
                if size >= STRETCH:
                    yield from self._looked_up(held)
                    held, size = [], 0
        yield from self._looked_up(held)

    def _looked_up(self, held: list[tuple[int, list[str]]]) -> Iterator[tuple[int, list]]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = set().union(*(found for _, found in held)).difference(self.known)
        self.known.update([(piece, self.older[piece]) for piece in new if piece in self.older])
        new = new.difference(self.known)
        special = [piece for piece in new if self.special.search(piece)]
        for pieces in (list(new.difference(special)), special):
            if pieces:
                self.known.update(zip(pieces, self._tokenized(pieces, pieces is special)))
        for place, found in held:
            yield place, list(map(self.known.__getitem__, found))

    def _tokenized(self, pieces: list[str], special: bool) -> list:
        if special:  # these tokens belong to no word
            each = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            ids, words = [x for e in each for x in e], [k for k, e in enumerate(each) for _ in e]
        else:  # one input of separate words: the library tokenizes each alone, and one list of ids comes back
            joined = self.tokenizer.encode_batch([pieces], is_pretokenized=True, add_special_tokens=False)[0]
            ids, words = joined.ids, joined.word_ids
        starts = np.searchsorted(np.array(words, dtype=np.int64), np.arange(len(pieces) + 1))
        return self.of(self.tokenizer, np.array(ids, dtype=np.uint32), starts)


@lru_cache(maxsize=2)
def shared_pieces(tokenizer_json: str, of: Callable) -> Pieces:
    """The ``Pieces`` that all tasks of a Python process use in turn."""
    return Pieces(tokenizer_json, of)


def lengths(tokenizer, ids: np.ndarray, starts: np.ndarray) -> list[int]:
    return np.diff(starts).tolist()


def read_local(path: str, mode: str = "r"):
    with open(path, mode, encoding="utf-8" if mode == "r" else None) as f:
        return f.read()


def _piecewise(tokenizer_json: str) -> Callable[[list[str]], list[int]]:
    pieces = shared_pieces(tokenizer_json, lengths)
    return lambda texts: [sum(map(sum, values)) for values in pieces.each(texts)]


def _whole(model: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(processor.encode(text)) for text in texts]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` per row of ``docs``.

    ``tokenizer``: a ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece,
    read here and sent to the tasks.
    """
    plain = tokenizer.endswith(".json")
    model = docs.sparkSession.sparkContext.broadcast(read_local(tokenizer, "r" if plain else "rb"))

    def count(batches: Batches) -> Batches:
        sizes = _piecewise(model.value) if plain else _whole(model.value)
        for block in blocks(batches, "text"):
            text = block.column("text").fill_null("")
            n = sizes(text.to_pylist())
            n_bytes = pa.compute.binary_length(text).cast(pa.int64())
            over = pa.array([x > limit for x in n], pa.bool_())
            yield pa.record_batch({"doc_id": block.column("doc_id"), "n_bytes": n_bytes, "n_tokens": pa.array(n, pa.int64()), "over_limit": over})

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
