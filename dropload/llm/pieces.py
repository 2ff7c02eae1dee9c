"""Encode texts into SentencePiece ids and decode them, with the vocabulary of a trained model file.

An Aho-Corasick automaton over all pieces reads a word once and names, through
its output links, every piece that ends at each character.  A Viterbi pass
relaxes the best score at that place with each of them.  For models trained by
merging, a piece may only follow one that merging would leave apart from it, so
the ids are those that the merges themselves would give.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from types import ModuleType

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import read_table

#: Stands for a space inside pieces.
BLANK = "▁"
#: A text that all usual normalisations would change.
UNCHANGED = "\ufb01  \uff21\t "
#: Units whose ids a task remembers before it starts afresh, and texts that it hands on at once.
REMEMBERED = 250_000
PAIRS_REMEMBERED = 300_000
ROWS_AT_ONCE = 500


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by id with their scores; ``by_bytes`` has the ids of the 256 byte pieces, or is empty."""

    pieces: list[str]
    scores: list[float]
    special: frozenset[int]
    by_bytes: list[int]
    unknown: int
    merges: bool
    digest: str


def read_vocabulary(file: str) -> PieceVocabulary:
    """Read a ``.model`` file.  Models that change texts first, or join words into one piece, are not supported."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    if model.normalize(UNCHANGED) != BLANK + UNCHANGED.replace(" ", BLANK):
        raise ValueError("models that normalise texts are not supported")
    ids = range(model.get_piece_size())
    pieces, scores = [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]
    special = frozenset(i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    if any(BLANK in p.lstrip(BLANK) for i, p in enumerate(pieces) if i not in special):
        raise ValueError("pieces that reach over a space are not supported")
    by_bytes = [i for i in ids if model.is_byte(i)]
    merged = [s for i, s in enumerate(scores) if i not in special and len(pieces[i]) > 1 and s > -1e8]
    return PieceVocabulary(pieces, scores, special, by_bytes, model.unk_id(), all(s == int(s) for s in merged),
                           hashlib.sha256(model.serialized_model_proto()).hexdigest())


class _Neighbours(dict):
    """Whether merging leaves two pieces apart when they meet, by the first one's id times their number plus the second's."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, pair: int) -> bool:
        pieces = self.codec.vocabulary.pieces
        left, right = (pieces[i] for i in divmod(pair, len(pieces)))
        if len(self) >= PAIRS_REMEMBERED:
            self.clear()
        self[pair] = apart = self.codec.merge(left + right) == [left, right]
        return apart


class PieceCodec(dict):
    """Ids of each unit (a word with the spaces before it) as 32-bit integers, found when first asked for."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.plain = {p: i for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.special}
        self.ranks = {p: vocabulary.scores[i] for p, i in self.plain.items()}
        self.apart = _Neighbours(self)
        self.automaton = ahocorasick.Automaton()
        for p, i in self.plain.items():
            if not vocabulary.merges or len(p) == 1 or self.merge(p) == [p]:
                self.automaton.add_word(p, (i, len(p), vocabulary.scores[i]))
        self.automaton.make_automaton()
        known = "".join(re.escape(p) for p in self.plain if len(p) == 1)
        self.runs = re.compile(f"[{known}]+|.", re.DOTALL)
        self.units = self._units()
        self.raw = [p.encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.by_bytes):
            self.raw[i] = bytes([value])
        for i in vocabulary.special - set(vocabulary.by_bytes):
            self.raw[i] = b""
        self.raw[vocabulary.unknown] = " ⁇ ".encode()

    def _units(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: before blanks, and after letters that only letters follow in pieces."""
        pairs = {pair for p in self.plain for pair in zip(p, p[1:])}
        letters = {p for p in self.plain if p.isalnum()} & set("".join(self.plain))
        while bad := {a for a, b in pairs if a in letters and b not in letters}:
            letters -= bad
        own = "".join(map(re.escape, sorted(letters)))
        if not own:
            return re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        return re.compile(f"{BLANK}*[^{own}{BLANK}]*[{own}]+|{BLANK}*[^{own}{BLANK}]+|{BLANK}+")

    def merge(self, text: str) -> list[str]:
        """Join neighbouring signs, best-scored piece first, until no two make a piece."""
        parts, rank = list(text), self.ranks.get
        while len(parts) > 1:
            scores = [rank(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def __missing__(self, unit: str) -> bytes:
        ids = np.fromiter(chain.from_iterable(map(self._best, self.runs.findall(unit))), np.int32).tobytes()
        if len(unit) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = ids
        return ids

    def _best(self, run: str) -> list[int]:
        """The best-scored pieces of a run of known characters; the bytes of an unknown one."""
        if len(run) == 1:
            if run in self.plain:
                return [self.plain[run]]
            by_bytes = self.vocabulary.by_bytes
            return [by_bytes[b] for b in run.encode()] if by_bytes else [self.vocabulary.unknown]
        merges, apart, n = self.vocabulary.merges, self.apart, len(self.raw)
        best, last, came = [-np.inf] * (len(run) + 1), [-1] * (len(run) + 1), [0] * (len(run) + 1)
        best[0] = 0.0
        for end, (piece, size, score) in self.automaton.iter(run):
            end += 1
            start = end - size
            if merges:  # just one of the pieces that end here may stand last
                if last[end] >= 0 or start and not apart[last[start] * n + piece]:
                    continue
            elif best[start] + score <= best[end]:
                continue
            best[end], last[end], came[end] = best[start] + score, piece, start
        ids, at = [], len(run)
        while at:
            ids.append(last[at])
            at = came[at]
        return ids[::-1]

    def forget(self) -> None:
        """Release the memory of all units and pairs seen so far."""
        self.clear()
        self.apart.clear()

    def encode(self, text: str) -> np.ndarray:
        units = self.units.findall(BLANK + text.replace(" ", BLANK)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace").replace(BLANK, " ")[1:]


def worker_codec(vocabulary: PieceVocabulary) -> PieceCodec:
    """The codec of this Python worker, which later tasks find again.  They should :meth:`~PieceCodec.forget` at their end."""
    shared = sys.modules.setdefault("_piece_codecs", ModuleType("_piece_codecs"))
    if vocabulary.digest not in vars(shared):
        setattr(shared, vocabulary.digest, PieceCodec(vocabulary))
    return getattr(shared, vocabulary.digest)


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the text again.

    Returns key, piece_ids and exact, one row for each input row.  A null or
    empty text has no ids and is exact.  Only texts that hold the sign which
    stands for a space, or characters outside a vocabulary without byte pieces,
    are not exact.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                ids = [codec.encode(t) for t in texts]
                exact = [codec.decode(i) == t for i, t in zip(ids, texts)]
                flat = np.concatenate(ids)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(ends, flat), pa.array(exact)],
                                      ["key", "piece_ids", "exact"])
        codec.forget()

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(encode, f"key {kind}, piece_ids array<int>, exact boolean").withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, vocabulary: PieceVocabulary, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``rows`` with the text that their piece ids stand for in column ``text``.  Null ids give a null text."""

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(vocabulary)
        for column in columns:
            yield pa.array([None if x is None else codec.decode(np.array(x, np.int32)) for x in column.to_pylist()], pa.string())

    return rows.withColumn(text, decode(F.col(ids)))


def corpus_vocabulary() -> PieceVocabulary:
    """The piece vocabulary among the tokenizer files that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, with their number."""
    encoded = encode_texts(read_table(spark, tables, "documents"), corpus_vocabulary())
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "exact")
