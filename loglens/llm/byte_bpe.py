"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks.  Each byte string is written with
one printable character per byte and becomes a piece of a sentencepiece BPE model whose
score is the negative rank, so sentencepiece merges the pair of lowest rank first, just
as byte-pair encoding does.  The model's normalisation is the identity.  Texts are cut
into pre-tokens by the split pattern, each pre-token is encoded on its own, and decoding
maps pieces back to their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from loglens.llm.common import documents, map_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern never joins what comes before a space with what follows it, so a text can
# first be cut into words with their leading space and runs of white space (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall

# Words remembered per Python worker before it starts afresh, and texts whose words are looked up at once.
CACHED_CHUNKS, TEXTS = 50_000, 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a ``.tiktoken`` file (base64 token, space, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def byte_characters() -> str:
    """One printable character per byte value: Latin-1 where it prints, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with one piece per ranked byte string, in rank order."""
    characters = byte_characters()
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-rank)
    return model.SerializeToString()


class ByteBpe(dict):
    """Encoder and decoder of one model; as a dict it holds the ids of recent words.

    Ids are kept as little-endian unsigned 32-bit integers, ready to be joined.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(self.characters)}
        numbers = range(1, self.pieces.get_piece_size())
        self.ids = np.array([0, *(-round(self.pieces.get_score(i)) for i in numbers)], "<u4")
        self.bytes_of = {int(self.ids[i]): bytes(byte_of[c] for c in self.pieces.id_to_piece(i)) for i in numbers}
        self.ranks = {token: rank for rank, token in self.bytes_of.items()}

    def learn(self, chunks: set[str]) -> None:
        """Adds the ids of chunks that aren't known yet."""
        split = {c: self.split(c) for c in chunks}
        tokens = {t: t.encode("utf-8") for parts in split.values() for t in parts}
        ids = {t: self.ranks[raw].to_bytes(4, "little") for t, raw in tokens.items() if raw in self.ranks}
        rest = [t for t in tokens if t not in ids]
        found = self.pieces.encode([tokens[t].decode("latin-1").translate(self.characters) for t in rest],
                                   num_threads=1)
        flat = self.ids[np.fromiter(chain.from_iterable(found), np.int64)].tobytes()
        ends = np.cumsum([0, *(4 * len(f) for f in found)]).tolist()
        ids.update((t, flat[a:b]) for t, a, b in zip(rest, ends, ends[1:]))
        self.update((c, b"".join([ids[t] for t in parts])) for c, parts in split.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; every pre-token is encoded on its own."""
        encoded = []
        for start in range(0, len(texts), TEXTS):
            chunks = [CHUNKS(t or "") for t in texts[start:start + TEXTS]]
            used = set().union(*chunks)
            if len(self) > CACHED_CHUNKS:
                self.clear()
            self.learn(used - self.keys())
            encoded += [b"".join(map(self.__getitem__, c)) for c in chunks]
        return encoded

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        encoded = self.encode(texts.to_pylist())
        offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
        return pa.array([self.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> ByteBpe:
    """The tokenizer of a serialised model, built once per Python worker."""
    return ByteBpe(model)


def _with_column(df: DataFrame, name: str, kind, source: str, convert) -> DataFrame:
    """``df`` with column ``name`` (replaced if present) made from column ``source`` batch by batch."""
    kept = [c for c in df.columns if c != name]
    schema = StructType([*(df.schema[c] for c in kept), StructField(name, kind)])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {c: batch.column(c) for c in kept}
        return pa.RecordBatch.from_pydict(columns | {name: convert(batch.column(source))})

    return map_batches(df, run, schema)


def encode(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of its text column; a null or empty text has no ids.

    Rows are independent: repeated rows and other columns pass through unchanged, and a
    column already named like ``ids`` is replaced.
    """
    return _with_column(df, ids, ArrayType(IntegerType()), text, lambda c: tokenizer(model).encode_column(c))


def decode(df: DataFrame, model: bytes, ids: str = "ids", data: str = "data") -> DataFrame:
    """``df`` with the bytes that its token ids stand for; null ids give empty bytes."""
    return _with_column(df, data, BinaryType(), ids,
                        lambda c: tokenizer(model).decode_column(c.fill_null([]) if c.null_count else c))


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and the decoded bytes."""
    model = build_model(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = tokenizer(model)
        ids = bpe.encode_column(batch.column("text"))
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(np.diff(ends).astype(np.int64)),
            "ids_sha256": [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends, ends[1:])],
            "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in bpe.decode_column(ids).to_pylist()],
        })

    return map_batches(documents(spark, base_dir).select("doc_id", "text"), run,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
