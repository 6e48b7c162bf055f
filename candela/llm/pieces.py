"""SentencePiece encoding with one forward pass over shared prefixes.

White space is marked with U+2581 and every marked word is segmented on its own.
A worker sorts the distinct words of a batch, which lists the paths of their
trie depth-first, and keeps the forward states of the current path: a word
only computes the states after the prefix it shares with the one before.

Models must be pair-merging ones, whose scores are merge priorities, not
probabilities. The state of a prefix is its last piece: the only one that merging
would leave beside the piece before it, which gives exactly the pieces that
merging gives. Other models, such as unigram ones, are refused.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Words and neighbouring pieces remembered per worker.
CACHED_WORDS = 400_000
CACHED_PAIRS = 1_000_000


def model_bytes(path: str | None = None) -> bytes:
    """The model at `path`, by default piece_bpe_32k.model in $TOKENIZER_DIR; it travels with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encode and decode with the pieces of a pair-merging model with byte fallback and identity normalization."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        if ModelProto.FromString(model).trainer_spec.model_type != TrainerSpec.BPE:
            raise ValueError("only pair-merging (BPE) models can be encoded")
        m = SentencePieceProcessor(model_proto=model)
        names = [(i, m.id_to_piece(i)) for i in range(m.vocab_size())]
        self._bytes = {int(p[3:5], 16): i for i, p in names if m.is_byte(i)}
        self._ids = {p: i for i, p in names if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))}
        self._score = {p: m.get_score(i) for p, i in self._ids.items()}
        texts = {i: p.replace(MARK, " ").encode() for p, i in self._ids.items()} \
            | {i: bytes([b]) for b, i in self._bytes.items()}
        self._texts = pa.array([texts.get(i, b"") for i in range(m.vocab_size())], pa.binary())
        self._longest = max(map(len, self._ids))
        self._pairs: dict[tuple[str, str], bool] = {}
        # The ids of a word, 4 bytes each, by the word without its first mark.
        self._words: dict[str, bytes] = {}

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of `left + right` ends with just these two pieces."""
        if len(self._pairs) >= CACHED_PAIRS:
            self._pairs.clear()
        apart = self._pairs[left, right] = not left or self._merge(left + right) == [left, right]
        return apart

    def _merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self._score.get(a + b, -float("inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if best[0] == -float("inf"):
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _segment(self, words: list[str]) -> None:
        """Fill the ids of sorted distinct words."""
        last, starts, before = [""], [0], ""  # per prefix of the current path: its last piece and where that begins
        ids, pairs, longest = self._ids, self._pairs, self._longest
        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], starts[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for begin in range(end - 1, max(-1, end - 1 - longest), -1):
                    piece = word[begin:end]
                    if piece in ids or begin == end - 1:
                        pair = last[begin], piece
                        apart = pairs.get(pair)
                        if apart if apart is not None else self._apart(*pair):
                            break
                last.append(piece)
                starts.append(begin)
            before, at, found = word, len(word), []
            while at:
                piece = last[at]
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found += [self._bytes[b] for b in reversed(piece.encode("utf-8", "replace"))]
                at = starts[at]
            self._words[word[1:]] = array("i", reversed(found)).tobytes()

    @staticmethod
    def _marked(text: str) -> list[str]:
        """The marked words of a text, each without its first mark."""
        if MARK not in text and "  " not in text and text[-1] != " " and text[0] != " ":
            return text.split(" ")
        return [word[1:] for word in _WORD.findall(MARK + text.replace(" ", MARK))]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of whole texts; null and empty texts have none."""
        marked = [self._marked(t) if t else [] for t in texts]
        distinct = set().union(*marked)
        if len(self._words) + len(distinct) > CACHED_WORDS:
            self._words.clear()
        self._segment(sorted(MARK + word for word in distinct - self._words.keys()))
        found = [b"".join(map(self._words.__getitem__, words)) for words in marked]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of ids from `encode`; a U+2581 of the text itself comes back as a space, as always in this format."""
        texts = self._texts.take(ids.flatten())
        # The pieces of a batch stand behind each other, so a text runs from its first piece to the next text's.
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        places = np.frombuffer(texts.buffers()[1], np.int32)[ends] if len(texts) else np.zeros(len(ends), np.int32)
        whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), texts.buffers()[2]])
        return pc.utf8_slice_codeunits(whole.cast(pa.string()), 1)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so later tasks find the words of earlier ones."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_pieces and ids of every whole text; none for null and empty ones. No shuffle."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids.value_lengths().cast(pa.int64()), ids],
                                                 names=["doc_id", "n_pieces", "ids"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")) \
        .mapInArrow(encoded, "doc_id long, n_pieces long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_pieces, ids and the text that the ids give."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.decode(part.column(2))],
                                                 names=["doc_id", "n_pieces", "ids", "text"])

    return encoded.select("doc_id", "n_pieces", "ids") \
        .mapInArrow(decoded, "doc_id long, n_pieces long, ids array<int>, text string")


def piece_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the documents table and decode it again: ids per document and the SHA-256 of the decoded text."""
    model = model_bytes()
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), model)
    return decode_pieces(encoded, model).select("doc_id", "n_pieces", "ids", F.sha2("text", 256).alias("text_sha256"))
