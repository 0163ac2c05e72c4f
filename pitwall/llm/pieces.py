"""SentencePiece models rebuilt on the tokenizers library.

The model file is a protocol buffer: its pieces with scores and types, the trainer's and the
normaliser's settings. They are read here field by field and turned into a tokenizers
pipeline with the same ids. Texts are encoded in batches by the library's own threads.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

SPACE = "▁"
#: Piece types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Characters whose words and ids are held at a time.
BATCH_CHARS = 1 << 18
#: Threads of the library in each task; every thread keeps memory of its own.
THREADS = 2
#: Words handed to a thread at a time, new words encoded at a time (the library's results take
#: about a kilobyte a word), and words remembered before starting afresh.
WORDS_AT_ONCE = 512
NEW_WORDS = 16 * WORDS_AT_ONCE
KNOWN_WORDS = 200_000


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True


def _fields(data: bytes):
    """(number, value) of a protocol buffer message: integers, or the bytes of anything else."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(wire) or varint()
        yield number, data[at: at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read the fields of a SentencePiece model that matter for encoding."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {3: NORMAL} | dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode("utf-8"), score, piece[3]))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.single_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def _merges(model: PieceModel, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first."""
    found = []
    for piece, score, kind in model.pieces:
        if kind == NORMAL:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in ids and right in ids:
                    found.append((-score, ids[left], ids[right], left, right))
    found.sort(key=lambda m: m[:3])
    return [(left, right) for *_, left, right in found]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizers pipeline that gives the model's ids."""
    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE(ids, _merges(model, ids), unk_token=model.pieces[unknown][0], fuse_unk=True,
                          byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.single_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED])
    return tokenizer


class PieceEncoder:
    """Encodes and decodes texts. A word is encoded when it is first met and then remembered.

    At that time sentencepiece encodes it too, to verify that both give the same ids. Where
    normalising does more than replace blanks, or a text ends in one, it encodes the whole text.
    """

    def __init__(self, model_file: bytes):
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))  # read when the first batch is encoded
        model = parse_model(model_file)
        self.tokenizer = build_tokenizer(model)
        # Texts are normalised before they are split, so words come as the model wants them.
        steps = self.tokenizer.normalizer
        self.tokenizer.normalizer = normalizers.Sequence([])
        lead = SPACE if model.dummy_prefix else ""
        self.plain = not model.charsmap and not model.single_spaces
        self.normalized = (lambda t: t and lead + t.replace(" ", SPACE)) if self.plain else steps.normalize_str
        self.checker = SentencePieceProcessor(model_proto=model_file)
        self.prefix = int(model.dummy_prefix)
        # Where no piece reaches past the end of a word, words can be encoded on their own.
        whole = any(SPACE in piece.lstrip(SPACE) for piece, _, _ in model.pieces)
        self.words = re.compile("(?s:.+)" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else
                      " \u2047 ".encode() if kind == UNKNOWN else p.replace(SPACE, " ").encode()
                      for p, _, kind in model.pieces]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes, self.same = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        parts = [words[i: i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        encodings = self.tokenizer.encode_batch(parts, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in encodings])
        sizes = np.concatenate([np.bincount(np.array(e.word_ids, np.int64), minlength=len(part))
                                for e, part in zip(encodings, parts)])
        expected = self.checker.encode([w.replace(SPACE, " ")[self.prefix:] for w in words], num_threads=1)
        same = np.fromiter(map(len, expected), np.int64, len(words)) == sizes
        # Ids are compared word by word only where the lengths agree.
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        other = np.fromiter(chain.from_iterable(
            e if ok else repeat(-1, n) for e, ok, n in zip(expected, same.tolist(), sizes.tolist())), np.int32, ends[-1])
        same[word[ids != other]] = False
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self.same = np.concatenate([self.same, same])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts in a row, how many each text has, whether each agrees with sentencepiece)."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        known, before = self.known, len(self.known)
        # Only one text is held as a list of words at a time.
        split = [np.fromiter((known.setdefault(w, len(known)) for w in self.words(self.normalized(t))), np.int32)
                 for t in texts]
        used = np.concatenate(split)
        new = islice(known, before, None)
        while words := list(islice(new, NEW_WORDS)):
            self._learn(words)
        # Lay out every used word's ids one after the other.
        counts = self.sizes[used]
        begins = (np.cumsum(self.sizes) - self.sizes)[used]
        ahead = np.cumsum(counts) - counts
        flat = self.ids[np.repeat(begins - ahead, counts) + np.arange(counts.sum())]
        ends = np.cumsum([0, *map(len, split)])
        tokens = np.concatenate([[0], np.cumsum(counts)])[ends]
        wrong = np.concatenate([[0], np.cumsum(~self.same[used])])[ends]
        same = np.diff(wrong) == 0
        for i, text in enumerate(texts):
            if not self.plain or text.endswith((" ", SPACE)):
                same[i] = np.array_equal(self.checker.encode(text), flat[tokens[i]: tokens[i + 1]])
        return flat, np.diff(tokens), same

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[self.prefix:] if text.startswith(" ") else text


def encoded(text: Column, model_file: bytes) -> Column:
    """Struct (token_ids, round_trip, parity) of each text; NULL counts as empty.

    `round_trip` tells whether decoding the ids gives the text back, `parity` whether
    sentencepiece gives the same ids, for the whole text or for all of its words where those
    are normalised alike. Texts are encoded whole.
    """
    @F.arrow_udf("token_ids array<int>, round_trip boolean, parity boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model_file)
        for batch in batches:
            parts, texts, size = [], [], 0
            for i, value in enumerate(batch):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size < BATCH_CHARS and i + 1 < len(batch):
                    continue
                ids, counts, same = encoder.encode(texts)
                ends = np.cumsum([0, *counts])
                back = [encoder.decode(ids[a:b].tolist()) == t for a, b, t in zip(ends[:-1], ends[1:], texts)]
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(back), pa.array(same)],
                    ["token_ids", "round_trip", "parity"]))
                texts, size = [], 0
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("token_ids", pa.list_(pa.int32())), ("round_trip", pa.bool_()), ("parity", pa.bool_())]))

    return encode(text)
