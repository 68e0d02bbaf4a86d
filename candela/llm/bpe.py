"""BPE encoding and decoding of whole documents, with tree concatenation for long unsplit text.

A document is cut where white space follows other text: the tokenizer always splits there, so the pieces can be
encoded alone and recurring ones looked up. A piece that holds a long run without any split is halved down to short
leaves; the leaves are encoded as one batch and concatenated pairwise. At each join a window around it is encoded
anew and grows until its first and last tokens are those that the two sides already have there. Two neighbouring
tokens of a byte-pair encoding that stand in one correct encoding may stand together in any, so the joined tokens
are then those of the whole run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from candela.llm.shared import text_slices

#: Unicode white space, as the tokenizers' patterns read it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WORD = re.compile(f"[^{WHITE}]+")

#: Runs without a split that are longer than this many bytes are encoded as a tree.
LEAF = 512
#: Pieces up to this length are remembered; the memory is emptied when it holds so many.
REMEMBERED_CHARS, REMEMBERED = 48, 1_000_000
#: Short pieces that are handed to the tokenizer as one text.
TOGETHER = 64

Tokens = list[tuple[int, str]]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does without special tokens added."""

    def __init__(self, tokenizer_json: str, leaf: int = LEAF):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {t.content: i for i, t in added.items()}
        # An added token that leaves its neighbours alone can stand between pieces.
        self.between = next(((t.content, i) for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        self.marks = re.compile("|".join(f"({re.escape(x)})" for x in self.added) or r"(?!)")
        # A marked word end makes the last token of a run depend on where the run ends, so such runs stay whole.
        self.splits = not getattr(self.tokenizer.model, "end_of_word_suffix", None)
        # Where white space gives no ids, pieces go without it; more of them are then equal.
        blank = self.tokenizer.encode(" \n", add_special_tokens=False).ids or self.splits
        self.piece = PIECE if blank else WORD
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self.piece.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = set(chain.from_iterable(pieces)).difference(self.known)
        short = [p for p in found if len(p) <= self.leaf]
        ids = dict(zip(short, self.encode_short(short)))
        ids |= {p: np.array(self.encode_long(p), "<u4").tobytes() for p in found if len(p) > self.leaf}
        self.known |= ids
        out = [b"".join(map(self.known.__getitem__, ps)) for ps in pieces]
        for p in found:
            if len(p) > REMEMBERED_CHARS:
                del self.known[p]
        return out

    def encode_short(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece, encoded many at a time with an added token between them."""
        between, mark = self.between or ("", -1)
        size = TOGETHER if between else 1
        runs = [pieces[i : i + size] for i in range(0, len(pieces), size)]
        for run, encoded in zip(runs, self.tokenizer.encode_batch_fast([between.join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            marks = np.flatnonzero(ids == mark)
            if len(marks) == len(run) - 1:
                raw = ids.tobytes()
                yield from (raw[a:b] for a, b in zip([0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), len(raw)]))
            else:  # A piece holds that token itself.
                yield from (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(run, add_special_tokens=False))

    def encode_long(self, piece: str) -> list[int]:
        if not self.splits:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        out: list[int] = []
        for part in filter(None, self.marks.split(piece)):
            if part in self.added:
                out.append(self.added[part])
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                out += [i for i, _ in self.concatenate(run)]
        return out

    def tokens(self, run: str) -> Tokens:
        return [(t.id, t.value) for t in self.tokenizer.model.tokenize(run)]

    def concatenate(self, run: str) -> Tokens:
        """The tokens of a run without splits: leaves first, then neighbours joined level by level."""
        parts = [self.tokens(run[i : i + self.leaf]) for i in range(0, len(run), self.leaf)]
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0] if parts else []

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        before, after = 4, 4
        while True:
            i, j = max(0, len(left) - before), min(len(right), after)
            window = self.tokens("".join(v for _, v in left[i:] + right[:j]))
            left_agrees = i == 0 or window[0] == left[i]
            right_agrees = j == len(right) or window[-1] == right[j - 1]
            if left_agrees and right_agrees:
                return left[:i] + window + right[j:]
            before, after = before * (1 if left_agrees else 2), after * (1 if right_agrees else 2)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker, so that its memory of pieces serves all of the worker's tasks."""
    # Spark runs a task on each core, so threads of the tokenizer's own would only compete for them.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, name])


def extended(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with their whole texts' ids as ``token_ids`` (array<int>).

    A null or empty text gives an empty array. A column of that name is replaced; all others are kept.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                ids = encoder(tokenizer_json).encode(texts)
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield with_column(rows, "token_ids", pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"))))

    return docs.mapInArrow(encode, extended(docs, "token_ids", T.ArrayType(T.IntegerType())))


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The rows of ``encoded`` with the text of their ``token_ids`` as ``decoded``, special tokens included.

    Null or empty ids give an empty text.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_json).tokenizer
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [x or [] for x in rows.column("token_ids").to_pylist()]
                yield with_column(rows, "decoded", pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string()))

    return encoded.mapInArrow(decode, extended(encoded, "decoded", T.StringType()))
