"""BPE encoding of lower-cased words, each shared beginning encoded once.

Texts are cut into words, and the distinct new words of a group of texts go
into a trie.  A token sequence is the right one exactly if each two neighbours
stay apart when merged alone, so the encoding of a beginning is known from its
last token and a shorter beginning.  One depth-first walk hands these last
tokens down the trie, and every word reads its own tokens back from its end.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Texts whose new words form one trie.
TOGETHER = 200

#: The steps that the tokenizer file must name for texts.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


#: What marks the last character of a word.
END = 0x10000


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


def _closed(characters: str) -> str:
    """The characters with the last one marked as the end of a word, so that no word begins another."""
    return characters[:-1] + chr(ord(characters[-1]) + END)


@dataclass
class Vocabulary:
    """Pieces and merges of a tokenizer file; in ``ids`` a piece that ends a word ends in a marked character."""

    pieces: list[str]
    ids: dict[str, int]
    merges: list[tuple[int, int]]
    special: dict[str, int]
    split: str

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a JSON file with byte-level BPE over lower-cased words; by default the 49k one in TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
            told = json.load(file)
        model, cuts = told["model"], told["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in told["normalizer"]["normalizers"]]
        if steps != NORMALIZERS or [c["type"] for c in cuts] != ["Split", "ByteLevel"] or told["decoder"] or told["post_processor"]:
            raise ValueError(f"{path} holds another kind of tokenizer")
        end = model["end_of_word_suffix"]

        def own(piece: str) -> str:
            return _closed(piece.removesuffix(end)) if piece.endswith(end) and piece != end else piece

        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        by_id = {i: piece for piece, i in (model["vocab"] | special).items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return cls([by_id[i] for i in range(len(by_id))], {own(p): i for p, i in model["vocab"].items()},
                   [(model["vocab"][a], model["vocab"][b]) for a, b in pairs], special, cuts[0]["pattern"]["Regex"])

    @cached_property
    def encoder(self) -> WordEncoder:
        """One encoder for all tasks of a worker that get this vocabulary."""
        return WordEncoder(self)


class Splitter:
    """Cuts texts into lower-cased words; special tokens stand for themselves."""

    def __init__(self, vocabulary: Vocabulary):
        longest = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest)) or r"(?!)")
        ascii_split = vocabulary.split.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        self.ascii_words = re.compile(ascii_split, re.ASCII).findall
        self.words = regex.compile(vocabulary.split).findall
        # Characters that Python's Unicode tables lack may be letters to the tokenizer's own library, which then makes the cuts.
        self.unknown = regex.compile(r"\p{Cn}").search
        self.lower = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.cut = pre_tokenizers.Split(Regex(vocabulary.split), "removed", invert=True).pre_tokenize_str

    def plain(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_words(text.lower())
        if self.unknown(text):
            return [word for word, _ in self.cut(self.lower(text))]
        # Each character is lowered by itself: a capital sigma never becomes a final one.
        return self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def __call__(self, text: str) -> list[str]:
        out, at = [], 0
        for found in self.special.finditer(text):
            out += [*self.plain(text[at : found.start()]), found[0]]
            at = found.end()
        return out + self.plain(text[at:]) if at else self.plain(text)


class Trie:
    """Words by shared beginnings; an edge holds all characters up to the next branch, so long words stay cheap."""

    def __init__(self):
        self.root: dict[str, list] = {}

    def insert(self, word: str) -> None:
        """Add a closed word."""
        node, at = self.root, 0
        while word[at] in node:
            edge = node[word[at]]
            label, below = edge
            same = len(label)
            if not word.startswith(label, at):
                same = 1
                while label[same] == word[at + same]:
                    same += 1
                edge[:] = label[:same], {label[same]: [label[same:], below]}
            elif not below:
                return  # the word is there already
            node, at = edge[1], at + same
        node[word[at]] = [word[at:], {}]


class WordEncoder:
    """Encodes texts to packed little-endian 32-bit ids, remembering those of the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, Splitter(vocabulary)
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.sizes = {i: len(piece) for piece, i in vocabulary.ids.items()}
        written = {i: piece for piece, i in vocabulary.ids.items()}
        self.made = {vocabulary.ids[written[a] + written[b]]: (a, b, rank) for rank, (a, b) in enumerate(vocabulary.merges)}
        if len(self.made) < len(self.ranks):
            raise ValueError("two merges make the same piece")
        self.longest = max(self.sizes.values())
        self.apart: dict[tuple[int, int], bool] = {}
        self.ids: dict[str, bytes] = {}
        self.forget()

    def forget(self) -> None:
        self.ids = {word: struct.pack("<I", i) for word, i in self.vocabulary.special.items()}

    def edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The parts that stand at one end (0: left, 1: right) of a token while it is merged, and the rank of the merge that ends each."""
        rank = len(self.ranks)
        while token in self.made:
            yield token, rank
            *parts, rank = self.made[token]
            token = parts[side]
        yield token, rank

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two tokens while they are made; of merges with equal rank the leftmost comes first."""
        rights = list(self.edge(right, 0))
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in rights:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def learn(self, words: list[str]) -> None:
        """Put new words into a trie, and find the ids of all in one walk.

        ``last`` holds the last token of each beginning of the current word,
        by length.
        """
        trie, written = Trie(), {}
        for word in words:
            closed = _closed(word.encode("utf-8", "replace").decode("latin-1").translate(BYTE_CHARACTERS))
            written[closed] = word
            trie.insert(closed)
        find, apart, longest = self.vocabulary.ids.get, self.apart, self.longest
        characters: list[str] = []
        last = [0]
        walk = [(0, edge) for edge in trie.root.values()]
        while walk:
            depth, (label, below) = walk.pop()
            del characters[depth:], last[depth + 1 :]
            near = "".join(characters[-longest:]) + label
            characters += label
            skipped = depth + len(label) - len(near)
            for end in range(len(near) - len(label) + 1, len(near) + 1):
                for start in range(max(0, end - longest), end):
                    token = find(near[start:end])
                    if token is None:
                        continue
                    if not skipped + start:
                        break
                    pair = last[skipped + start], token
                    if pair not in apart:
                        apart[pair] = self.stay_apart(*pair)
                    if apart[pair]:
                        break
                last.append(token)
            if below:
                walk += [(len(characters), edge) for edge in below.values()]
            else:
                self.ids[written["".join(characters)]] = self.read_back(last)

    def read_back(self, last: list[int]) -> bytes:
        """The packed ids of a word, from the last tokens of all its beginnings."""
        at, tokens = len(last) - 1, []
        while at:
            tokens.append(last[at])
            at -= self.sizes[last[at]]
        return struct.pack(f"<{len(tokens)}I", *reversed(tokens))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; new words are learnt for ``TOGETHER`` texts at a time."""
        for start in range(0, len(texts), TOGETHER):
            cut = [self.split(text or "") for text in texts.slice(start, TOGETHER).to_pylist()]
            if len(self.ids) > REMEMBERED:
                self.forget()
            self.learn(list(set().union(*cut).difference(self.ids)))
            for words in cut:
                yield b"".join(map(self.ids.__getitem__, words))

    def decode(self, packed: bytes) -> str:
        """The pieces of packed ids, separated by spaces."""
        return " ".join(map(self.vocabulary.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class WordTokenizer:
    """Columns that encode texts and decode ids; the vocabulary (a fixed file) is sent to the tasks once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._sent = spark.sparkContext.broadcast(Vocabulary.read(path))

    def round_trip(self, text: Column) -> Column:
        """A struct of ``ids`` (binary, four little-endian bytes each) and ``decoded``, the pieces they stand for.

        Null and empty texts, and those of white space alone, have no ids.
        Marked as not deterministic, so that Spark encodes once however often
        the result is used.
        """
        sent = self._sent

        @F.arrow_udf("struct<ids:binary,decoded:string>")
        def both(texts: pa.Array) -> pa.Array:
            encoder = sent.value.encoder
            ids = list(encoder.encode(texts))
            decoded = pa.array(map(encoder.decode, ids), pa.string())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], names=["ids", "decoded"])

        return both.asNondeterministic()(text)
