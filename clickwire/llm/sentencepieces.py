"""SentencePiece models on the tokenizers library: the same ids, encoded in multithreaded batches."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import utf8
from clickwire.llm.encoding import WordEncoder, remembered

MARKER = "▁"  # stands for a space
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2
JOINED = 256  # words encoded as one text


def _parsed(model: bytes):
    from sentencepiece import sentencepiece_model_pb2

    found = sentencepiece_model_pb2.ModelProto()
    found.ParseFromString(model)
    return found


@lru_cache(maxsize=2)
def rebuild_tokenizer(model: bytes, prefix: bool = True):
    """A tokenizer for a serialised SentencePiece model: normaliser, space marker, pieces with
    their scores, byte fallback and decoder. Without ``prefix`` no space is put before a text."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    spec = _parsed(model)
    trained, normal = spec.trainer_spec, spec.normalizer_spec
    pieces = [(p.piece, p.score) for p in spec.pieces]
    if trained.model_type == UNIGRAM:
        core = models.Unigram(pieces, unk_id=trained.unk_id, byte_fallback=trained.byte_fallback)
    elif trained.model_type == BPE:
        ids = {piece: i for i, (piece, _) in enumerate(pieces)}
        usable = {p.piece for p in spec.pieces if p.type in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score in pieces if p in usable
                  for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]
        core = models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=pieces[trained.unk_id][0], fuse_unk=True,
                          byte_fallback=trained.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(normal.precompiled_charsmap)] if normal.precompiled_charsmap else []
    if normal.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    prefix = prefix and normal.add_dummy_prefix
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, *[normalizers.Prepend(MARKER)] * prefix, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *[decoders.Strip(" ", 1, 0)] * prefix])
    return tokenizer


def piece_encoder(model: bytes):
    """A function from UTF-8 texts to ids as little-endian 32-bit numbers, the same as SentencePiece's.

    If no piece has a space after another character, and the normaliser leaves spaces alone, a
    text's ids are those of its words with the spaces before them, and each distinct one is
    encoded once, many joined to one text. Other models encode whole texts. Whatever is encoded
    is also given to the SentencePiece library; where the two differ, its ids hold.
    """
    import sentencepiece

    spec = _parsed(model)
    normal = spec.normalizer_spec
    official = sentencepiece.SentencePieceProcessor(model_proto=model)
    inner = any(MARKER in p.piece.lstrip(MARKER) for p in spec.pieces)
    if inner or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        whole = rebuild_tokenizer(model)

        def encode_whole(text: bytes) -> bytes:
            ours, theirs = whole.encode(text.decode(), add_special_tokens=False).ids, official.encode(text.decode())
            return np.array(ours if ours == theirs else theirs, "<u4").tobytes()

        return encode_whole
    tokenizer = rebuild_tokenizer(model, prefix=False)
    begins = np.array([p.piece.startswith(MARKER) for p in spec.pieces])

    def encode(new: list[bytes]) -> Iterator[bytes]:
        """A word with one space before it begins where a piece with the marker does."""
        single = [w for w in new if len(w) > 1 and w[1:2] != b" "]
        known = {}
        joined = [single[at:at + JOINED] for at in range(0, len(single), JOINED)]
        texts = [b"".join(words).decode() for words in joined]
        for words, text, found in zip(joined, texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            starts = np.flatnonzero(begins[ids])
            if len(starts) == len(words) and found.ids == official.encode(text[1:]):
                stored, edges = ids.tobytes(), (4 * starts).tolist() + [4 * len(ids)]
                known.update(zip(words, (stored[a:b] for a, b in zip(edges, edges[1:]))))
        for word in new:  # SentencePiece puts a space before each text itself, but none before an empty one
            yield known.get(word) or np.array(official.encode(word[1:].decode()) if word != b" " else lone_space, "<u4").tobytes()

    lone_space = tokenizer.encode(" ", add_special_tokens=False).ids
    words = re.compile(rb" +[^ ]*").findall
    return WordEncoder(encode, split=lambda text: words(b" " + text.replace(MARKER.encode(), b" ")) if text else [])


def piece_decoder(model: bytes):
    """A function from ids (little-endian 32-bit numbers) to the UTF-8 text they stand for."""
    spec = _parsed(model)
    prefix = spec.normalizer_spec.add_dummy_prefix
    table = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(MARKER, " ").encode() for p in spec.pieces]

    def decode(ids: bytes) -> bytes:
        text = b"".join(map(table.__getitem__, array("I", ids)))
        return text[1:] if prefix and text.startswith(b" ") else text

    return decode


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_ids``, ``ids`` (little-endian 32-bit numbers) and
    ``round_trip``: whether decoding the ids gives the text back.

    Missing and empty texts have no ids. Repeated rows stay.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_ids: int, ids: binary, round_trip: boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = remembered(piece_encoder, model), piece_decoder(model)
        for texts in batches:
            known = list(utf8(texts))
            ids = [encode(t) for t in known]
            same = [decode(i) == t for i, t in zip(ids, known)]
            yield pa.StructArray.from_arrays(
                [pa.array([len(i) // 4 for i in ids], pa.int32()), pa.array(ids, pa.binary()), pa.array(same)],
                ["n_ids", "ids", "round_trip"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_ids", "ids", "round_trip")]
    return docs.select(*kept, encoded(F.col(text)).alias("_encoded")).select(*kept, "_encoded.*")


def decode_pieces(rows: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``rows`` with ``text``, decoded from ``ids``; missing ids give an empty text."""
    ship_package(rows.sparkSession)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        tokenizer = rebuild_tokenizer(model)
        return pa.array(tokenizer.decode_batch([np.frombuffer(i or b"", "<u4").tolist() for i in column.to_pylist()],
                                               skip_special_tokens=False), pa.string())

    return rows.withColumn("text", decoded(F.col(ids)))
