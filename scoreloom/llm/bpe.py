"""Byte-level BPE: encode texts by a rank file and decode the ids.

The rank file lists byte strings in the order in which merges made them.  A
sentencepiece BPE model is written straight from it: each byte becomes a
character of its own, each piece scores its negative rank, and texts are not
normalised.  Merging the best-scored pair first is then merging the lowest
rank first.  Texts are cut into pre-tokens, each encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

#: Contractions, then words, numbers and other marks with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split = regex.compile(SPLIT).findall
#: The same cuts for texts without other letters, digits or spaces, which the plainer engine finds faster.
_split_ascii = re.compile(SPLIT.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9").replace(" ?A-Za-z+", " ?[A-Za-z]+")
                          .replace(" ?0-9+", " ?[0-9]+"), re.ASCII).findall

#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 150_000
#: Texts whose new pre-tokens are merged in one call.
TOGETHER = 200

#: Byte ``b`` is written as the character 256 + b, none of which means anything to the model.
_AS_CHARACTERS = {b: 256 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 text and rank on each line), in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path} must hold each rank from 0 once")
    return [piece for _, piece in ranked]


def default_ranks() -> list[bytes]:
    """The ranks of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _characters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_AS_CHARACTERS)


def serialized_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece model file in which a piece's id is its rank."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=_characters(piece), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class Encoder:
    """Encodes texts to packed little-endian 32-bit ids, remembering those of the pre-tokens met so far."""

    def __init__(self, pieces: list[bytes], model: bytes):
        self.ids: dict[str, bytes] = {}
        self.known = {piece: rank for rank, piece in enumerate(pieces)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def learn(self, tokens: list[str]) -> None:
        octets = [t.encode() for t in tokens]
        merged = self.model.encode([_characters(o) for o in octets], num_threads=1)
        for token, own, ids in zip(tokens, octets, merged):
            whole = self.known.get(own)
            self.ids[token] = struct.pack(f"<{len(ids)}I", *ids) if whole is None else struct.pack("<I", whole)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; new pre-tokens are merged for ``TOGETHER`` texts at a time."""
        for start in range(0, len(texts), TOGETHER):
            group = (t or "" for t in texts.slice(start, TOGETHER).to_pylist())
            cut = [(_split_ascii if text.isascii() else _split)(text) for text in group]
            if len(self.ids) > REMEMBERED:
                self.ids.clear()
            fresh = set().union(*cut).difference(self.ids)
            self.learn(list(fresh))
            for tokens in cut:
                yield b"".join(map(self.ids.__getitem__, tokens))


def decode(pieces: list[bytes], packed: bytes | None) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


class Tokenizer:
    """Columns that encode texts and decode ids; the vocabulary (a fixed file) is sent to the tasks once."""

    def __init__(self, spark: SparkSession, pieces: list[bytes] | None = None):
        pieces = default_ranks() if pieces is None else pieces
        self._sent = spark.sparkContext.broadcast((pieces, serialized_model(pieces)))

    def encode(self, text: Column) -> Column:
        """Ids as binary, four little-endian bytes each; none for a null or empty text.

        Marked as not deterministic, so that Spark encodes once however often the ids are used.
        """
        sent, made = self._sent, []

        @F.arrow_udf("binary")
        def ids(texts: pa.Array) -> pa.Array:
            if not made:
                made.append(Encoder(*sent.value))
            return pa.array(made[0].encode(texts), pa.binary())

        return ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for: the text's UTF-8 when the ids came from ``encode``."""
        sent = self._sent

        @F.arrow_udf("binary")
        def octets(packed: pa.Array) -> pa.Array:
            return pa.array((decode(sent.value[0], p.as_py()) for p in packed), pa.binary())

        return octets(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the ids and, as ``decoded``, the bytes they decode to, made in one worker a task."""
        sent, made = self._sent, []

        @F.arrow_udf("struct<ids:binary,decoded:binary>")
        def both(texts: pa.Array) -> pa.Array:
            if not made:
                made.append(Encoder(*sent.value))
            ids = pa.array(made[0].encode(texts), pa.binary())
            decoded = pa.array((decode(sent.value[0], p.as_py()) for p in ids), pa.binary())
            return pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

        return both.asNondeterministic()(text)
