"""SentencePiece encoding that keeps each piece's place in the original text.

The model's compiled character map rewrites a text by repeatedly replacing
the longest prefix it knows. ``CharacterMap`` follows the same map and notes
where each normalised byte came from, so a piece's bytes in the normalised
text lead back to a span of original bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁".encode()
#: Texts are encoded in groups of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000


class CharacterMap:
    """Longest-prefix replacements of a compiled map: a double-array trie, then NUL-ended results."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).tolist() if compiled else []
        self.results = compiled[4 + trie_bytes :]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of ``text[at:]`` and what replaces it; 0 if none."""
        found = (0, b"")
        if not self.units:
            return found
        node = self._offset(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit & 256:
                begin = self.units[node] & 0x7FFFFFFF
                found = (i + 1 - at, self.results[begin : self.results.index(b"\0", begin)])
        return found


class PieceEncoder:
    """Encodes texts with one model, giving ids and original byte spans."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.spec = spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i).encode().replace(SPACE, b" ") for i in range(size)]
        byte = [self.processor.is_byte(i) for i in range(size)]
        self.lengths = np.array([1 if b else len(p) for p, b in zip(pieces, byte)], np.int64)
        self.unknown = self.processor.unk_id()

    def sources(self, text: bytes) -> np.ndarray | None:
        """Original offset of every normalised byte and of the end; None if they are the same.

        A space stands for the model's space mark, which is one byte here.
        """
        if not self.map.units and not self.spec.remove_extra_whitespaces and SPACE not in text:
            return None
        norm, origin, at = bytearray(), [], 0
        while at < len(text):
            length, result = self.map.longest(text, at)
            if not length:
                lead = text[at]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                result = text[at : at + length]
                whole = result != SPACE
                origin.extend(range(at, at + length) if whole else [at])
                norm += result if whole else b" "
            else:
                result = result.replace(SPACE, b" ")
                origin.extend([at] * len(result))
                norm += result
            at += length
        origin = np.array([*origin, len(text)], np.int64)
        if self.spec.remove_extra_whitespaces:
            space = np.frombuffer(bytes(norm), np.uint8) == 32
            keep = ~space
            keep[1:] |= ~space[:-1]
            if len(space) and space.any():
                last = len(space) - np.argmax(~space[::-1]) if (~space).any() else 0
                keep[last:] = False
                keep[0] = not space[0]
            origin = np.append(origin[:-1][keep], origin[len(keep[: np.flatnonzero(keep)[-1] + 1])] if keep.any() else len(text))
        return origin

    def spans(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each piece; pieces that stand for no original byte are empty."""
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():
            surfaces = self.processor.encode(text.decode(), out_type=str)
            lengths = np.array([len(s.encode().replace(SPACE, b" ")) if i == self.unknown else n for s, i, n in zip(surfaces, ids, lengths)])
        ends = np.cumsum(lengths)
        starts = ends - lengths
        if self.spec.add_dummy_prefix and len(ids):
            starts, ends = np.maximum(starts - 1, 0), ends - 1
        origin = self.sources(text)
        return (starts, ends) if origin is None else (origin[starts], origin[ends])


def _lists(arrays: list[np.ndarray], kind) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays).astype(kind) if arrays else np.array([], kind)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def slices(batch: pa.RecordBatch, texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into stretches of about ``limit`` text bytes, one row at least."""
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        yield batch.slice(int(a), int(b - a))


def encode(docs: DataFrame, model_path: str | None = None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns with ``ids, starts, ends, decoded`` for every row.

    ``ids`` are the model's ids without begin or end marks, ``starts`` and
    ``ends`` the original UTF-8 byte span of each piece, and ``decoded`` the
    text that the ids give back. ``model_path`` defaults to
    ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``; the
    model travels with the tasks. NULL counts as an empty text, which has no
    ids. Columns of ``docs`` outside ``keep`` are not read.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    rows = docs.select(*keep, docs[text_col].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for part in slices(batch, batch.column(batch.num_columns - 1)):
                texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
                ids = [np.array(x, np.int32) for x in encoder.processor.encode(texts, num_threads=1)]
                spans = [encoder.spans(t.encode(), i) for t, i in zip(texts, ids)]
                decoded = encoder.processor.decode([x.tolist() for x in ids], num_threads=1) if ids else []
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:-1],
                        _lists(ids, np.int32),
                        _lists([s for s, _ in spans], np.int32),
                        _lists([e for _, e in spans], np.int32),
                        pa.array(decoded, pa.string()),
                    ],
                    names=[*keep, "ids", "starts", "ends", "decoded"],
                )

    added = StructType.fromDDL("ids array<int>, starts array<int>, ends array<int>, decoded string")
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], *added.fields]))
