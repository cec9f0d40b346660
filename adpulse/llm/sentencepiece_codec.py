"""SentencePiece encoding and decoding on the multithreaded tokenizers library.

A SentencePiece model file is read as a protobuf and its parts are rebuilt:
the normaliser (character map, white-space rules), the marker that stands for
a space, the scored pieces (unigram models) or the merges their scores imply
(BPE models), and byte fallback. Batches of texts are encoded on all cores a
task may use. :func:`mismatches` holds the result against the SentencePiece
library's own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType,
                               StructField, StructType)
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from adpulse.llm.common import slices

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def default_model_path() -> str:
    """The 32k-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer that encodes and decodes as the SentencePiece model does.

    Control pieces such as ``<s>`` are never produced from text.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    trainer, rules = proto.trainer_spec, proto.normalizer_spec
    if trainer.treat_whitespace_as_suffix:
        raise ValueError("models with the space marker at the end of a piece "
                         "are not supported")
    if trainer.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces],
                              trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        core = models.BPE(
            {p.piece: i for i, p in enumerate(proto.pieces)},
            _merges(proto.pieces), fuse_unk=True,
            unk_token=proto.pieces[trainer.unk_id].piece,
            byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError(f"unsupported model type {trainer.model_type}")
    tokenizer = Tokenizer(core)

    steps: list = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "),
                  normalizers.Replace(Regex("^ | $"), "")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)

    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(),
         decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []))
    return tokenizer


def _merges(pieces) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    usable = {p.piece: i for i, p in enumerate(pieces)
              if p.type in (NORMAL, USER_DEFINED)}
    found = []
    for text, i in usable.items():
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in usable and right in usable:
                found.append((-pieces[i].score, i, usable[left],
                              usable[right], left, right))
    return [(x[4], x[5]) for x in sorted(found)]


class Encoder:
    """Encodes batches of texts, remembering the words of earlier ones.

    If no piece of the vocabulary continues over the start of a word, a text's
    tokens are those of its words one after the other. The words not seen yet
    go to the tokenizer in one multithreaded batch. Other vocabularies get
    whole texts. With ``verify``, the SentencePiece library encodes the same
    words, and :meth:`agrees` tells which texts it would encode differently.
    """

    def __init__(self, model: bytes, most_words: int = 250_000,
                 verify: bool = False):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.tokenizer = build_tokenizer(model)
        self.by_word = not any(
            re.search(f"[^{SPACE}]{SPACE}", p.piece)
            for p in proto.pieces if p.type in (NORMAL, USER_DEFINED))
        rules = proto.normalizer_spec
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        #: Nothing to normalise but the spaces.
        self.plain = not (rules.precompiled_charsmap
                          or rules.remove_extra_whitespaces)
        self.normalizer = self.tokenizer.normalizer
        if self.by_word:  # words are normalised before they are split
            self.tokenizer.normalizer = normalizers.Sequence([])
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.library = SentencePieceProcessor(
            model_proto=model) if verify else None
        self.differing: set[str] = set()

    def _normal(self, text: str) -> str:
        if self.plain:
            return self.prefix + text.replace(" ", SPACE) if text else text
        return self.normalizer.normalize_str(text)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(x.ids, np.int32)
                    for x in self.tokenizer.encode_batch_fast(
                        texts, add_special_tokens=False)]
        split = [WORD.findall(self._normal(t)) for t in texts]
        if len(self.known) > self.most_words:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        ids = [array("i", x.ids) for x in self.tokenizer.encode_batch_fast(
            new, add_special_tokens=False)]
        self.known.update(zip(new, (x.tobytes() for x in ids)))
        if self.library:
            self.differing.update(
                word for word, own, theirs in zip(new, ids, self._library(new))
                if own.tolist() != theirs)
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), np.int32)
                for words in split]

    def _library(self, words: list[str]) -> list[list[int]]:
        """The library's ids of words that already carry their marker."""
        found = self.library.encode(
            [w.removeprefix(self.prefix).replace(SPACE, " ") for w in words],
            num_threads=1)
        # It puts no marker before an empty text, so a marker alone has none.
        marker = [self.library.piece_to_id(SPACE)]
        return [marker if w == SPACE == self.prefix else ids
                for w, ids in zip(words, found)]

    def agrees(self, texts: list[str], ids: list[np.ndarray]) -> list[bool]:
        """Whether the library gives each text the ``ids`` it got here."""
        if not self.by_word:
            return [own.tolist() == theirs for own, theirs in zip(
                ids, self.library.encode(texts, num_threads=1))]
        return [not self.differing or self.differing.isdisjoint(
            WORD.findall(self._normal(t))) for t in texts]


class Decoder:
    """Texts of token ids: the pieces' bytes one after the other, markers as
    spaces, without the space put before the text. Control pieces are silent;
    bytes that are not UTF-8 become U+FFFD."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.skip = int(proto.normalizer_spec.add_dummy_prefix)
        self.pieces = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else
            b"" if p.type == CONTROL else
            proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN else
            p.piece.replace(SPACE, " ").encode() for p in proto.pieces]

    def __call__(self, ids) -> str:
        if ids is None:
            return ""
        text = b"".join(map(self.pieces.__getitem__, ids))
        return text[self.skip * text.startswith(b" "):].decode(
            "utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(model: bytes, verify: bool) -> tuple[Encoder, Decoder]:
    """Kept by the worker process, so its next task finds the words too."""
    return Encoder(model, verify=verify), Decoder(model)


def encode(docs: DataFrame, model_path: str | None = None,
           text_col: str = "text", into: str = "tokens",
           round_trip: str | None = None, parity: str | None = None,
           batch_bytes: int = 2 << 20) -> DataFrame:
    """``docs`` with the token ids of the whole text in column ``into``.

    NULL and empty texts have no tokens. Other columns stay; a column that is
    already called ``into`` is replaced. With ``round_trip``, a column of that
    name tells whether the ids decode to the text (NULL counts as empty); with
    ``parity``, one tells whether the SentencePiece library gives the same ids.
    The model file is read where the job is planned and travels with the tasks.
    """
    model = _read(model_path)
    added = {into: ArrayType(IntegerType())} | (
        {name: BooleanType() for name in (round_trip, parity) if name})
    kept = docs.select(*[F.col(c) for c in docs.columns if c not in added],
                       F.col(text_col).cast("string").alias("__text"))
    schema = StructType(kept.schema.fields[:-1] + [
        StructField(name, kind) for name, kind in added.items()])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _codec(model, parity is not None)
        for batch in batches:
            for part in slices(batch, batch_bytes):
                texts = [t or "" for t in part.column(-1).to_pylist()]
                ids = encoder(texts)
                ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
                columns = [*part.columns[:-1], pa.ListArray.from_arrays(
                    ends, np.concatenate(ids))]
                if round_trip:
                    columns.append(pa.array([
                        decoder(x.tolist()) == t for x, t in zip(ids, texts)]))
                if parity:
                    columns.append(pa.array(encoder.agrees(texts, ids)))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, target)],
                    schema=target)

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, model_path: str | None = None,
           tokens_col: str = "tokens", into: str = "text") -> DataFrame:
    """``tokens`` with the text its ids stand for in column ``into``; NULL or
    no ids give an empty text."""
    model = _read(model_path)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = Decoder(model)
        for ids in batches:
            yield ids.map(one).astype(object)

    return tokens.withColumn(into, F.pandas_udf(run, "string")(
        F.col(tokens_col)))


def mismatches(texts: list[str], model: bytes) -> list[int]:
    """Positions of the texts that the SentencePiece library encodes
    differently."""
    own = SentencePieceProcessor(model_proto=model)
    return [i for i, (a, b) in enumerate(zip(
        own.encode(texts, num_threads=1), Encoder(model)(texts)))
        if a != b.tolist()]


def _read(path: str | None) -> bytes:
    with open(path or default_model_path(), "rb") as handle:
        return handle.read()
