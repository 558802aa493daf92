"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

The pieces that cover a text form a lattice. A forward pass sums, for every position, the
weights of all paths that reach it; a backward pass then draws one path from the end with the
exact probability of each. Where no piece crosses a position, the lattice falls into parts that
don't depend on each other, so both passes go through all parts of a block of text at once.
Draws are hashes of the row's key and the position: the same row gets the same segmentation
wherever and however often it runs.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_texts

# Bytes of text whose lattice is held at once; a part that is longer is still held whole.
BLOCK = 1 << 17
# Stands before every text. UTF-8 never has this byte, so no piece crosses it.
BARRIER = 0xFF
# How many bytes a character has by its first one.
LEADS = np.repeat([1, 2, 3, 4, 1], [0xC0, 0x20, 0x10, 0x08, 0x08])


def vocabulary(model_file: str) -> tuple[dict[bytes, int], list[bytes], np.ndarray]:
    """Ids of all pieces as they stand in a text, the bytes each id decodes to, and the ids of
    single bytes, which spell characters that have no piece."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, data, spelled = {}, [], np.zeros(256, np.int32)
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            data.append(bytes([int(piece[3:-1], 16)]))
            spelled[data[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            data.append(b"")
        else:
            data.append(piece.replace("▁", " ").encode())
            ids[data[-1]] = i
    return ids, data, spelled


def uniform(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1 that depend on a key and a position alone."""
    x = keys + positions.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


class Lattices:
    """Samples segmentations. Pieces weigh their rank in the vocabulary to the power of minus
    `sharpness`, as word frequencies do."""

    def __init__(self, model_file: str, sharpness: float):
        self.ids, data, self.spelled = vocabulary(model_file)
        self.weights = (10.0 + np.arange(len(data) + 1)) ** -sharpness
        self.weights[-1] = 0.0  # what id -1, no piece, weighs
        self.longest = max(map(len, self.ids))
        # A tree of all beginnings of pieces; those that go on come first and have a row of `after`.
        begun = {piece[:n] for piece in self.ids for n in range(len(piece))}
        nodes = {p: i for i, p in enumerate([b"", *sorted(begun - {b""}), *sorted(self.ids.keys() - begun)])}
        self.inner = len(begun)
        self.after = np.full((self.inner, 256), len(nodes), np.int32)
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        for p, i in nodes.items():
            self.piece[i] = self.ids.get(p, -1)
            if p:
                self.after[nodes[p[:-1]], p[-1]] = i

    def edges(self, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each end and each length less one, the id of the piece that begins before `size`,
        or -1; and the positions up to `size` that no piece crosses."""
        found = np.full((size + self.longest + 1, self.longest), -1, np.int32)
        text = np.full(size + self.longest + 4, BARRIER, np.uint8)
        text[:min(len(data), len(text))] = data[:len(text)]
        first = (text & 0xC0) != 0x80
        width = LEADS[text]
        whole = np.zeros(len(text), bool)
        reach = np.arange(1, size + 1)
        at, node = np.flatnonzero(first[:size]), 0
        for length in range(1, self.longest + 1):
            node = self.after[node, text[at + (length - 1)]]
            piece = self.piece[node]
            ends = piece >= 0
            begins = at[ends]
            found[begins + length, length - 1] = piece[ends]
            reach[begins] = begins + length
            whole[begins[width[begins] == length]] = True
            more = node < self.inner
            at, node = at[more], node[more]
            if not len(at):
                break
        # Characters without a piece are spelled by their bytes.
        leads = np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
        spelled = np.flatnonzero(~whole[leads[:size]])
        found[spelled + 1, 0] = self.spelled[text[spelled]]
        furthest = np.maximum.accumulate(reach)
        return found, np.r_[0, np.flatnonzero(furthest == np.arange(1, size + 1)) + 1]

    def draw(self, found: np.ndarray, cuts: np.ndarray, keys: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """For each end in a block the id of the drawn piece, or -1. Each part between two cuts
        has the key of its row and the place where that row starts."""
        sums = np.ones(cuts[-1] + 1)
        shares = np.ones((cuts[-1] + 1, self.longest), np.float32)
        order = np.argsort(cuts[:-1] - cuts[1:], kind="stable")  # longest parts first
        begins, lengths = cuts[:-1][order], np.diff(cuts)[order]
        longer = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 2), side="right")
        for step in range(1, lengths[0] + 1):
            ends = begins[:longer[step - 1]] + step
            looked = min(step, self.longest)
            places = ends[:, None] - np.arange(1, looked + 1)
            upto = np.cumsum(sums[places] * self.weights[found[:, :looked][ends]], axis=1)
            total = upto[:, -1]
            shares[ends, :looked] = upto / np.where(total > 0, total, 1)[:, None]
            going = longer[step]  # where a part ends, the next one begins with a sum of its own
            sums[ends[:going]] = total[:going]
            if step >= self.longest and going:  # only ratios matter from here on
                low = np.flatnonzero((total[:going] > 0) & (total[:going] < 1e-100))
                if len(low):
                    sums[places[low] + 1] /= total[low, None]
        drawn = np.full(cuts[-1] + 1, -1, np.int32)
        ends, begins = cuts[1:], cuts[:-1]
        while len(ends):
            length = (shares[ends] <= uniform(keys, ends - origins)[:, None]).sum(axis=1)
            drawn[ends] = found[ends, length]
            ends = ends - length - 1
            more = ends > begins
            ends, begins, keys, origins = ends[more], begins[more], keys[more], origins[more]
        return drawn

    def sample(self, texts: list[str | None], keys: list[str]) -> pa.Array:
        """One segmentation of each text with a space put before it."""
        rows = [b"\xff" if t is None else b"\xff " + t.encode() for t in texts]
        data = np.frombuffer(b"".join(rows), np.uint8)
        starts = np.cumsum([0, *map(len, rows)])
        hashed = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        at, size, ids, ends = 0, BLOCK, [], []
        while at < len(data):
            size = min(size, len(data) - at)
            found, cuts = self.edges(data[at:at + size + self.longest + 4], size)
            if len(cuts) < 2:  # one part is longer than the block
                size *= 2
                continue
            row = np.searchsorted(starts, cuts[:-1] + at, side="right") - 1
            drawn = self.draw(found, cuts, hashed[row], starts[row] - at)
            here = np.flatnonzero(drawn >= 0)
            here = here[data[at + here - 1] != BARRIER]
            ids.append(drawn[here])
            ends.append(here + at)
            at, size = at + int(cuts[-1]), BLOCK
        offsets = np.searchsorted(np.concatenate([*ends, []]), starts, side="right").astype(np.int32)
        values = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32))
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([t is None for t in texts], pa.bool_()))


@lru_cache(maxsize=2)
def lattices(model_file: str, sharpness: float) -> Lattices:
    """Kept by a worker between its tasks."""
    return Lattices(model_file, sharpness)


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 0.7) -> DataFrame:
    """Add `pieces`, the ids of one sampled segmentation of each whole text, to
    `docs(doc_id, text, ...)`.

    The draw depends on `seed`, doc_id and nothing else outside the text, so repeated rows get
    equal pieces. A null text gets null, an empty one the single piece of the space put before
    every text. An existing column `pieces` is replaced. Rows don't depend on each other.
    """
    prepare_texts(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = lattices(model_file, sharpness)
        for keys, texts in batches:
            yield sampler.sample(texts.to_pylist(), [f"{seed}:{k}" for k in keys.to_pylist()])

    return docs.withColumn("pieces", sample("doc_id", "text"))


def decode_pieces(pieces: Column, model_file: str) -> Column:
    """The exact text that was segmented into `pieces`."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data = pa.array(vocabulary(model_file)[1], pa.binary())
        for rows in batches:
            parts = pa.ListArray.from_arrays(rows.offsets, data.take(rows.values))
            texts = pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)
            yield pc.if_else(rows.is_valid(), texts, pa.scalar(None, pa.string()))

    return decode(pieces)
