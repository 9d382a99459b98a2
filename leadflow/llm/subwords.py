"""Encode texts as the subword pieces of a SentencePiece model, with each piece's place in the text.

A text is first normalised: at every place the longest rule of the model's
compiled character map applies, and each character that comes out remembers
the byte it comes from. The library then cuts the normalised text into pieces,
and their lengths lead through those marks back to bytes of the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from leadflow.llm.tables import documents

SPACE = "▁"  # stands for a space inside pieces
NOTHING = np.uint32(2**32 - 1)  # stands for a character that a rule removes, until all rules are applied
#: Characters encoded at once; a longer text makes a batch of its own.
BATCH_CHARS = 1_000_000
#: A task remembers the pieces of words until they have so many characters.
KEPT_CHARS = 3_000_000


class CharacterMap(NamedTuple):
    rules: dict[str, str]   # replaced characters and what takes their place
    start: re.Pattern[str]  # where a rule may apply
    longest: int


class Normalized(NamedTuple):
    text: str
    source: np.ndarray  # for each UTF-8 byte, and the end, its byte in the original text


def character_map(compiled: bytes) -> CharacterMap | None:
    """Read the rules out of a compiled map: a double-array trie of replaced
    characters, whose values are places in the texts that follow it."""
    if not compiled:
        return None
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]

    def first_child(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    rules, nodes, keys = {}, first_child(units[:1]), [b""]
    while keys:
        children = nodes[:, None] ^ np.arange(1, 256)
        parent, label = np.nonzero((units[np.minimum(children, len(units) - 1)] & 0x800000FF) == np.arange(1, 256))
        at = children[parent, label]
        keys = [keys[p] + bytes([b + 1]) for p, b in zip(parent, label)]
        nodes = at ^ first_child(units[at])
        for i in np.flatnonzero(units[at] & 256):
            value = int(units[nodes[i]] & 0x7FFFFFFF)
            rules[keys[i].decode()] = texts[value:texts.index(b"\0", value)].decode()
    single, first, second = ("".join(map(re.escape, sorted(s))) for s in (
        {k for k in rules if len(k) == 1}, {k[0] for k in rules if len(k) > 1}, {k[1] for k in rules if len(k) > 1}))
    return CharacterMap(rules, re.compile("|".join([f"[{first}][{second}]"] * bool(first) + [f"[{single}]"] * bool(single))), max(map(len, rules)))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _widths(codes: np.ndarray) -> np.ndarray:
    """Bytes of each character in UTF-8."""
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def normalized(text: str, rules: CharacterMap | None = None, prefix: bool = True, single_spaces: bool = False) -> Normalized:
    """Apply ``rules``, mark spaces, and keep the source of every byte.

    ``prefix`` puts a space before the text, which takes up nothing of it.
    ``single_spaces`` drops repeated spaces and those at either end.
    """
    codes = _codes(text)
    source = np.concatenate([[0], np.cumsum(_widths(codes))])
    end = source[-1]
    source = source[:-1]
    if rules:
        parts, sources, done, at = [], [], 0, 0
        while m := rules.start.search(text, at):
            at = m.start()
            length = next((n for n in range(min(rules.longest, len(text) - at), 0, -1) if text[at:at + n] in rules.rules), 0)
            if length:
                new = _codes(rules.rules[text[at:at + length]]) if rules.rules[text[at:at + length]] else np.array([NOTHING])
                parts += [codes[done:at], new]
                sources += [source[done:at], np.full(len(new), source[at])]
                done = at + length
            at += length or 1
        codes, source = np.concatenate([*parts, codes[done:]]), np.concatenate([*sources, source[done:]])
    other = np.flatnonzero(codes != 32) if single_spaces else np.arange(min(1, len(codes)))
    begin = source[other[:1]]  # of what follows the spaces that are dropped; nothing if none does
    codes, source = codes[codes != NOTHING], source[codes != NOTHING]
    if single_spaces:
        space = codes == 32
        last = int(np.max(np.flatnonzero(~space & (codes != ord(SPACE))), initial=-1)) + 1  # a mark at the end counts as a space
        end = source[last] if last < len(codes) else end
        keep = ~(space & np.concatenate([[True], space[:-1]])[:len(space)]) & (np.arange(len(codes)) < last)
        codes, source = codes[keep], source[keep]
    codes = np.where(codes == 32, ord(SPACE), codes).astype(np.uint32)
    if prefix and len(begin) and (len(codes) or not single_spaces):
        codes, source = np.concatenate([[ord(SPACE)], codes]).astype(np.uint32), np.concatenate([begin, source])
    return Normalized(codes.tobytes().decode("utf-32-le", "surrogatepass"), np.append(np.repeat(source, _widths(codes)), end).astype(np.int32))


class Encoder:
    """Pieces of texts by a model given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("only models with byte fallback, leading spaces and no symbols of the user's are supported")
        spec = proto.normalizer_spec
        self.settings = character_map(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.decode = SentencePieceProcessor(model_proto=model, num_threads=1).decode
        # Texts reach the library normalised, so its own normalisation is turned off.
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # Where no piece has a space inside, words are cut into pieces on their own.
        inside = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.end = np.int32(self.library.eos_id())
        self.pieces: dict[str, list[int]] = {}
        self.kept = 0  # characters of their keys
        self.words = re.compile("(?s:.+)" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its pieces' ids, first bytes and last bytes (exclusive), the end piece last."""
        ready = [normalized(t, *self.settings) for t in texts]
        words = [self.words(n.text) for n in ready]
        if self.kept > KEPT_CHARS:
            self.pieces, self.kept = {}, 0
        new = list(set(chain.from_iterable(words)).difference(self.pieces))
        self.pieces |= zip(new, self.library.encode(new, num_threads=1), strict=True)
        self.kept += sum(map(len, new))
        for n, own in zip(ready, words, strict=True):
            found = np.array(list(chain.from_iterable(map(self.pieces.__getitem__, own))), np.int32)
            places = np.concatenate([[0], np.cumsum(self.sizes[found])])
            end = n.source[-1:]
            yield (np.append(found, self.end), np.concatenate([n.source[places[:-1]], end]),
                   np.concatenate([n.source[places[1:]], end]))


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _text_batches(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        total += len(held[-1])
        if total >= BATCH_CHARS or i == len(texts) - 1:
            yield first, held
            first, held, total = i + 1, [], 0


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, begins and ends of every row of ``docs`` (doc_id, text).

    ``begins`` and ``ends`` (exclusive) are each piece's bytes in the text's
    UTF-8. Where one character becomes several pieces, the last of them has all
    its bytes and the others none. An end piece closes every text; a null or
    empty text has nothing else. Repeated rows stay, other columns are left
    out, and texts of any length are encoded whole.
    """
    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in _text_batches(part.column("text").to_pylist()):
                columns = list(zip(*_encoder(model).encode(texts)))
                offsets = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(first, len(texts)),
                                                  *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c), pa.int32())) for c in columns)],
                                                 ["doc_id", "ids", "begins", "ends"])
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and text of every row of ``encoded`` (doc_id, ids); no ids make an empty text."""
    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 500):
                rows = part.slice(at, 500)
                texts = _encoder(model).decode([i or [] for i in rows.column("ids").to_pylist()])
                yield pa.RecordBatch.from_arrays([*rows.select(["doc_id", "ids"]).columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of ``folder``, by default the one that TOKENIZER_DIR names. Tasks get its bytes, not its path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of pieces of every document, with digests of their ids and of the text they decode to."""
    model = read_model()
    return decode_texts(encode_texts(documents(spark, root), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
