"""SentencePiece encoding that keeps where in the original text every piece came from.

The text is normalised here, by longest prefix through the model's compiled
character map, with a record of the source byte behind every normalised byte.
The pieces of the normalised text are then projected back to spans of the
original bytes.  The library merges pieces one space-separated segment at a
time, so frequent segments are encoded once per task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Segments that a task remembers, and rows of encoded output it holds at once.
REMEMBERED = 1 << 18
ROWS_AT_ONCE = 256

ENCODED = "ids binary, bounds binary"


def read_model(path: str) -> bytes:
    """The bytes of a model file on Spark's driver, which sends them to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def character_map(compiled: bytes) -> dict[str, str]:
    """Replacements of a compiled character map.

    The map is the trie's size in bytes, a double-array trie of 32-bit units,
    and zero-terminated replacement strings; a leaf's value is the offset of
    its string.
    """
    if not compiled:
        return {}
    size = int(np.frombuffer(compiled, "<u4", 1)[0])
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    strings = compiled[4 + size :]
    child = units >> 10 << ((units & 512) >> 6)
    labels = np.arange(1, 256)
    found, todo = {}, [(b"", int(child[0]))]
    while todo:
        prefix, at = todo.pop()
        nodes = at ^ labels
        fits = nodes < len(units)
        fits[fits] = (units[nodes[fits]] & 0x800000FF) == labels[fits]
        for label, node in zip(labels[fits].tolist(), nodes[fits].tolist()):
            key, below = prefix + bytes([label]), node ^ int(child[node])
            if units[node] >> 8 & 1:
                start = int(units[below] & 0x7FFFFFFF)
                found[key] = strings[start : strings.index(b"\0", start)]
            todo.append((key, below))
    return {k.decode(): v.decode() for k, v in found.items()}


class PieceEncoder:
    """A model as a normaliser with alignment, a segment encoder and a decoder."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.rules = character_map(proto.normalizer_spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        heads = "".join(map(re.escape, sorted({k[0] for k in self.rules})))
        self.head = re.compile(f"[{heads}]") if heads else None
        spec = proto.normalizer_spec
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("models that mark spaces as suffixes or not at all are not supported")
        # Merging never crosses the start of a run of spaces when no piece does.
        apart = proto.trainer_spec.byte_fallback and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.segment = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+" if apart else "(?s:.+)")
        self.lengths = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in proto.pieces])
        spec.Clear()
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        spec.escape_whitespaces = True
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, spaces still as spaces, and the source byte of each of its
        UTF-8 bytes with a space counted as the three bytes of its mark; one more at the end."""
        if not self.rules and not self.squeeze:
            start = b" " if self.prefix and text else b""
            raw = np.frombuffer(start + text.encode(), np.uint8)
            source = np.repeat(np.arange(len(raw) + 1) - len(start), np.append(1 + 2 * (raw == 32), 1))
            return start.decode() + text, np.maximum(source, 0)
        parts: list[tuple[str, int, int]] = []  # text, source characters from, to
        at, n = 0, len(text)
        while self.head and (hit := self.head.search(text, at)):
            i = hit.start()
            size = next((k for k in range(min(self.longest, n - i), 0, -1) if text[i : i + k] in self.rules), 0)
            parts += [(text[at:i], at, i)] if i > at else []
            parts.append((self.rules[text[i : i + size]], i, i + size) if size else (text[i], i, i + 1))
            at = i + max(size, 1)
        parts += [(text[at:], at, n)] if at < n else []
        source = np.concatenate([[0], np.cumsum(_widths(text))])
        out = "".join(p[0] for p in parts)
        # For every normalised character: where its source begins.
        begins = [
            source[a:b] if b - a == len(new) and new == text[a:b] else np.full(len(new), source[a]) for new, a, b in parts
        ]
        begin = np.concatenate([*begins, np.zeros(0, np.int64)]).astype(np.int64)
        end = source[-1]
        if self.squeeze and out:
            space = np.frombuffer(out.encode("utf-32-le"), "<u4") == 32
            keep = ~space | np.append(False, ~space[:-1])
            stop = len(space) - int(np.argmax(~space[::-1])) if not space.all() else 0
            keep[stop:] = False
            end = begin[stop] if stop < len(begin) else end
            out, begin = "".join(c for c, k in zip(out, keep) if k), begin[keep]
        if self.prefix and out:
            out, begin = " " + out, np.append(begin[0], begin)
        widths = _widths(out)
        widths[np.frombuffer(out.encode("utf-32-le"), "<u4") == 32] = 3
        return out, np.append(np.repeat(begin, widths), end)

    def merged(self, segments: list[str]) -> bytes:
        """Ids of the segments, one after another; those not met before are merged together."""
        ids = list(map(self.known.get, segments))
        if None in ids:
            new = list({s for s, i in zip(segments, ids) if i is None})
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(segments))
            merged = self.merger.encode(new, num_threads=1)
            self.known.update(zip(new, [array("I", i).tobytes() for i in merged]))
            ids = map(self.known.__getitem__, segments)
        return b"".join(ids)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids with begin and end marks, and one more bound than ids, as little-endian
        unsigned 32-bit integers: id i covers the source bytes bounds[i] to bounds[i + 1]."""
        out, source = self.normalise(text)
        body = self.merged(self.segment.findall(out))
        ids = np.frombuffer(body, "<u4")
        lengths = self.lengths[ids]
        if lengths.sum() != len(source) - 1:
            lengths = self._lengths(out)
        bounds = source[np.concatenate([[0, 0], np.cumsum(lengths)])] if len(ids) else np.array([source[-1]] * 2)
        first, last = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return first + body + last, np.append(bounds, source[-1]).astype("<u4").tobytes()

    def _lengths(self, out: str) -> np.ndarray:
        # Unknown pieces stand for texts of any length; the library knows which.
        return np.array([len(p.encode()) for s in self.segment.findall(out) for p in self.merger.encode(s, out_type=str)])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that tasks go on with the segments known."""
    return PieceEncoder(model)


def _widths(text: str) -> np.ndarray:
    """Bytes that each character takes in UTF-8."""
    if text.isascii():
        return np.ones(len(text), np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)


def encode_texts(documents: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``doc_id, ids, bounds`` of every whole text; with ``decode``, ``decoded`` as well.

    ``ids`` and ``bounds`` are little-endian unsigned 32-bit integers, as
    ``PieceEncoder.encode`` describes them.  A null text is encoded as an empty
    one: begin and end marks alone.  Repeated rows give repeated rows; columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = [encoder.encode(t or "") for t in part["text"].to_pylist()]
                columns = [part["doc_id"], pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())]
                if decode:
                    columns.append(pa.array([encoder.decode(r[0]) for r in rows], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "bounds", "decoded"][: len(columns)])

    schema = f"doc_id bigint, {ENCODED}" + ", decoded string" * decode
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, schema)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded texts."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
