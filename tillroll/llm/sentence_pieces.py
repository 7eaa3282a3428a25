"""Encode and decode a corpus with a SentencePiece model.

The ``sentencepiece`` package loads the model and normalises text. Segmentation uses
``StreamingViterbi``, so the lattice size is independent of document length.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm import corpus, word_memo
from tillroll.llm.viterbi import StreamingViterbi
from tillroll.llm.words import TokenizedTexts
from tillroll.llm.workers import sizes_to_offsets, ship_library, slice_text_batches

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, piece ``ids`` and ``round_trip`` (whether the ids decode to the text).

    Null or empty text yields no ids. The round trip fails only where the model itself is lossy:
    normalisation, unknown characters, or a literal space marker being treated as a space. Null and
    duplicate document ids are passed through, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    model = Path(model_path).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model)
        for batch in slice_text_batches(batches):
            ids = codec.encode(batch["text"])
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    schema = "doc_id long, ids array<int>, round_trip boolean"
    return corpus.select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing that column if it exists.

    Null or empty arrays decode to an empty string. Control pieces are skipped, and null or
    out-of-vocabulary ids decode as the unknown piece. All rows and other columns are preserved.
    """
    ship_library(encoded.sparkSession)
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _get_codec(model).decode(ids)

    return encoded.withColumn("text", decode_ids("ids"))


class _Codec:
    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._normalize = processor.normalize
        self._unknown = processor.unk_id()
        self._prefix = (
            self._normalize("a").removesuffix("a").replace(_SPACE_MARKER, " ").encode()
        )
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                self._ids[piece] = array("i", [piece_id]).tobytes()
                scores[piece] = processor.get_score(piece_id)
        self._surfaces = pa.array(surfaces)
        # BPE scores are ranks; unigram scores are log probabilities.
        self._lattice = StreamingViterbi(
            scores, all(map(float.is_integer, scores.values()))
        )
        # If no piece spans two words, paths converge at word boundaries, so words can be cached.
        self._by_word = all(map(_WORD_PATTERN.fullmatch, scores))
        self._memo = word_memo.WordTokenCache(
            lambda words: pa.array(map(self._ids_of, words))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        delimited = pa.array(map(self._parted, texts.to_pylist()), pa.string())
        packed = self._memo.joined(
            TokenizedTexts.among(pc.split_pattern(delimited, " "))
        ).to_pylist()
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )

    def _parted(self, text: str) -> str:
        """Normalise the text, which escapes its spaces, then mark safe split points with spaces."""
        text = self._normalize(text)
        if not self._by_word:
            return text
        return text.replace(_SPACE_MARKER, f" {_SPACE_MARKER}").replace(
            f"{_SPACE_MARKER} ", _SPACE_MARKER
        )

    def _ids_of(self, segment: str) -> bytes:
        pieces = self._lattice.pieces(segment)
        return b"".join(
            [self._ids.get(piece) or self._fallback(piece) for piece in pieces]
        )

    def _fallback(self, character: str) -> bytes:
        ids = (
            map(self._byte_ids.get, character.encode())
            if self._byte_ids
            else [self._unknown]
        )
        return array("i", ids).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        raw = (text.removeprefix(self._prefix) for text in joined.to_pylist())
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())


@lru_cache(1)
def _get_codec(model: bytes) -> _Codec:
    """Return one codec per Python worker, so its word cache is reused across tasks."""
    return _Codec(model)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids, their count, and whether decoding restores the text."""
    model_path = corpus.get_tokenizer_path("piece_bpe_32k.model")
    encoded = encode(corpus.read_documents(spark, data_dir), model_path)
    return encoded.withColumn("n_ids", F.size("ids").cast("long"))
