"""Encoding of texts with a SentencePiece vocabulary, and decoding, without loss.

All pieces form one Aho-Corasick automaton.  A single pass over the text follows its states;
at every byte the output links name the pieces that end there, and each relaxes the best score
of a segmentation up to that byte.  No piece spans a word start, so words are segmented
separately, every distinct word of a block once, and all of them side by side: one step
advances the automaton by one byte in every word.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from . import byte_hashing as bh

BLOCK_BYTES = 1 << 20
BLOCK_IDS = 1 << 18
BLANK = 32
WORD_MARK = "▁"


class Automaton:
    """The pieces' trie with failure and output links.  Only the trie's own edges are kept; a byte
    without an edge is looked up again from the failure link, so all of it takes about 1 MB."""

    def __init__(self, pieces: list[bytes]):
        self.size = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        first = np.cumsum(self.size) - self.size
        at = np.zeros(len(pieces), dtype=np.int64)
        levels, count = [], 1
        for depth in range(int(self.size.max())):
            live = np.flatnonzero(self.size > depth)
            edges, which = np.unique(at[live] * 256 + data[first[live] + depth], return_inverse=True)
            at[live] = count + which
            levels.append(edges)
            count += len(edges)
        # Edges are in ascending order, and the node that edge k leads to is k + 1.
        self.edges = np.concatenate(levels).astype(np.int32)
        self.fail, self.link = np.zeros((2, count), dtype=np.int32)
        self.piece = np.full(count, -1, dtype=np.int32)
        self.piece[at] = np.arange(len(pieces))
        node = 1
        for depth, edges in enumerate(levels):
            here = slice(node, node := node + len(edges))
            if depth:
                self.fail[here] = self.move(self.fail[edges // 256], edges % 256)
            fail = self.fail[here]
            self.link[here] = np.where(self.piece[fail] >= 0, fail, self.link[fail])

    def move(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The states that follow ``state`` after one more byte each."""
        out = np.zeros(len(state), dtype=np.int32)
        live, state, byte = np.arange(len(state)), state.astype(np.int32), byte.astype(np.int32)
        while len(live):
            edge = state * 256 + byte
            k = np.searchsorted(self.edges, edge)
            there = self.edges[np.minimum(k, len(self.edges) - 1)] == edge
            out[live[there]] = k[there] + 1
            more = ~there & (state > 0)
            live, state, byte = live[more], self.fail[state[more]], byte[more]
        return out


@lru_cache(maxsize=2)
def automaton(pieces: tuple[bytes, ...]) -> Automaton:
    return Automaton(list(pieces))


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model file.

    A text gets one blank in front, as SentencePiece does, and blanks are the pieces' word
    mark.  Bytes that no piece covers become byte pieces; so does the word mark itself where a
    text holds it, which keeps decoding exact."""

    def __init__(self, model: bytes):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        own = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.vocabulary = tuple((sp.id_to_piece(i).replace(WORD_MARK, " ").encode(), i, sp.get_score(i)) for i in own)
        if any(b" " in p.lstrip(b" ") for p, _, _ in self.vocabulary):
            raise ValueError("a piece that spans a word start is not supported")
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_score = min(s for _, _, s in self.vocabulary) - 10.0
        self.n_ids = sp.get_piece_size()

    @cached_property
    def _own(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([v[k] for v in self.vocabulary]) for k in (1, 2))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids, number of ids of each text`` of texts that stand one after the other."""
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], BLANK)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        # Words start at a blank after another character.
        start = np.zeros(len(data) + 1, dtype=bool)
        start[1:-1] = (data[1:] == BLANK) & (data[:-1] != BLANK)
        start[offsets] = True
        start[-1] = False
        start = np.flatnonzero(start)
        end = np.append(start[1:], len(data))
        _, one, which = np.unique(bh.range_hashes(bh.prefix_hashes(data), start, end), return_index=True, return_inverse=True)
        ids, counts = self._segment(data[bh.ranges(start[one], (end - start)[one])], (end - start)[one])
        first = np.cumsum(counts) - counts
        total = np.concatenate([[0], np.cumsum(counts[which])])
        return ids[bh.ranges(first[which], counts[which])], np.diff(total[np.searchsorted(start, offsets)])

    def _segment(self, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a = automaton(tuple(p for p, _, _ in self.vocabulary))
        link, piece, size = a.link, a.piece, a.size
        piece_ids, scores = self._own
        # Longest first, so the words that are still going are always the first ones.
        order = np.argsort(-length, kind="stable")
        base = (np.cumsum(length + 1) - length - 1)[order]
        source = (np.cumsum(length) - length)[order]
        going = np.searchsorted(-length[order], -np.arange(int(length.max(initial=0))), "left")
        best = np.zeros(len(data) + len(length))
        back = np.zeros(len(best), dtype=np.int32)  # bytes of the last piece
        last = np.zeros(len(best), dtype=np.int32)  # its id
        state = np.zeros(len(length), dtype=np.int32)
        for j, n in enumerate(going):
            byte = data[source[:n] + j]
            state[:n] = a.move(state[:n], byte)
            here = base[:n] + j + 1
            top, step, used = best[here - 1] + self.byte_score, np.ones(n, dtype=np.int32), self.byte_ids[byte]
            node = np.where(piece[state[:n]] >= 0, state[:n], link[state[:n]])
            live = np.flatnonzero(node)
            while len(live):
                p = piece[node[live]]
                reached = best[here[live] - size[p]] + scores[p]
                better = reached > top[live]
                won = live[better]
                top[won], step[won], used[won] = reached[better], size[p[better]], piece_ids[p[better]]
                node[live] = link[node[live]]
                live = live[node[live] > 0]
            best[here], back[here], last[here] = top, step, used
        ends = np.zeros(len(best), dtype=bool)
        at = base + length[order]
        counts = np.zeros(len(length), dtype=np.int64)
        live = np.flatnonzero(at > base)
        while len(live):
            ends[at[live]] = True
            counts[order[live]] += 1
            at[live] -= back[at[live]]
            live = live[at[live] > base[live]]
        return last[ends], counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``bytes, offsets`` of the texts."""
        table = [b""] * self.n_ids
        for p, i, _ in self.vocabulary:
            table[i] = p
        for b, i in enumerate(self.byte_ids):
            table[i] = bytes([b])
        size = np.array([len(p) for p in table])
        first = np.cumsum(size) - size
        data = np.frombuffer(b"".join(table), dtype=np.uint8)[bh.ranges(first[ids], size[ids])]
        total = np.concatenate([[0], np.cumsum(size[ids])])
        offsets = total[np.concatenate([[0], np.cumsum(counts)])]
        filled = np.diff(offsets) > 0
        return np.delete(data, offsets[:-1][filled]), offsets - np.concatenate([[0], np.cumsum(filled)])


def _texts(codec: PieceCodec, ids: np.ndarray, counts: np.ndarray, missing: pa.Array) -> pa.Array:
    data, offsets = codec.decode(ids, counts)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return pc.if_else(missing, None, texts.cast(pa.binary()).cast(pa.string()))


def encode_documents(documents: DataFrame, codec: PieceCodec, decoded: bool = False) -> DataFrame:
    """``doc_id, text, token_ids``: null texts have null ids, empty ones none.  Ids that stand
    more than once, or are null, are carried through; other columns are left out.  With ``decoded``,
    a column of that name has the text that the ids stand for."""
    def encode(batches):
        for batch in batches:
            for row, data, offsets in bh.text_chunks(batch.column("text"), BLOCK_BYTES):
                ids, counts = codec.encode(data, offsets)
                part = batch.slice(row, len(counts))
                missing = part.column("text").is_null()
                total = np.concatenate([[0], np.cumsum(counts)])
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(ids, pa.int32()), mask=missing)]
                if decoded:
                    columns.append(_texts(codec, ids, counts, missing))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "token_ids", "decoded"][:len(columns)])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, text string, token_ids array<int>" + ", decoded string" * decoded)


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``token_ids`` stand for; null for null ids.
    A column already named decoded is replaced."""
    encoded = encoded.drop("decoded")

    def decode(batches):
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("token_ids")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            total, row = np.cumsum(counts), 0
            while row < len(counts):  # blocks of rows, or one long row
                stop = max(row + 1, int(np.searchsorted(total, total[row] - counts[row] + BLOCK_IDS, "right")))
                part = batch.slice(row, stop - row)
                lists = part.column("token_ids")
                texts = _texts(codec, lists.flatten().to_numpy(), counts[row:stop], lists.is_null())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, "decoded"])
                row = stop

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
