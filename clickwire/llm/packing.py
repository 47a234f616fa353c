"""Best-fit packing of tokenized documents into sequences by a grouping genetic algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwire.config import run_dir, ship_package
from clickwire.llm.common import cut_lineage, utf8
from clickwire.llm.encoding import remembered, word_piece_encoder

SEPARATOR = 0
# Pieces packed together. More pieces leave no room for better fits, only for slower ones.
GROUP = 8192
ISLANDS = 3


def token_pieces(docs: DataFrame, definition: str, capacity: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each text's ids and a separator, cut at ``capacity``.

    ``ids`` holds little-endian 32-bit numbers. A missing text counts as empty.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = remembered(word_piece_encoder, definition), 4 * capacity
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for key, value in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                    ids = encode(value) + end
                    rows += [(key, n, s // 4, ids[s:s + size]) for n, s in enumerate(range(0, len(ids), size))]
                keys, pieces, starts, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, part.schema[0].type), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


class Rooms:
    """Open bins by the room they have left, for best fit in constant time."""

    def __init__(self, capacity: int):
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._present = 0

    def add(self, bin_: int, room: int) -> None:
        self._by_room[room].append(bin_)
        self._present |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        """The bin with the least room that still holds ``length``, and its room."""
        fitting = self._present >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        bins = self._by_room[room]
        found = bins.pop()
        if not bins:
            self._present &= ~(1 << room)
        return found, room


def best_fit(lengths: np.ndarray, bins: np.ndarray, loose: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` with the ``loose`` pieces put where they leave least room, in the given order."""
    bins = bins.copy()
    bins[loose] = -1
    placed = bins >= 0
    fill = np.bincount(bins[placed], lengths[placed]).astype(np.int64)
    rooms = Rooms(capacity)
    for bin_ in np.flatnonzero(fill).tolist():
        rooms.add(bin_, capacity - int(fill[bin_]))
    new, where = len(fill), []
    for length in lengths[loose].tolist():
        bin_, room = rooms.take(length) or (new, capacity)
        new += bin_ == new
        rooms.add(bin_, room - length)
        where.append(bin_)
    bins[loose] = where
    return np.unique(bins, return_inverse=True)[1]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Mean squared fill: high when few bins are used and the slack is gathered in few of them."""
    return float(np.mean((np.bincount(bins, lengths) / capacity) ** 2))


def crossover(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """``one`` with whole well-filled bins of ``other`` injected.

    Bins of ``one`` that hold a piece twice then are dissolved, and with them the emptiest one
    and some others that have room left. Their other pieces are put back by best fit, longer ones
    mostly first: some disorder finds combinations that the strict order never tries.
    """
    fill = np.bincount(other, lengths)
    donors = (fill >= 0.999 * capacity) & (rng.random(len(fill)) < 0.5)
    injected = donors[other]
    fill = np.bincount(one, lengths)
    dissolved = (fill < capacity) & (rng.random(len(fill)) < rng.choice([0.1, 0.3]))
    dissolved[np.argmin(fill)] = True
    dissolved[one[injected]] = True
    child = np.where(injected, other + len(fill), one)
    loose = np.flatnonzero(dissolved[one] & ~injected)
    disorder = 1 + rng.choice([0.5, 3]) * rng.random(len(loose))
    return best_fit(lengths, child, loose[np.argsort(-lengths[loose] * disorder, kind="stable")], capacity)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, generations: int,
           rng: np.random.Generator) -> list[np.ndarray]:
    """The population after some generations, fittest first; it ends early when no bin can be saved."""
    rank = lambda bins: (-int(bins.max(initial=-1)), fitness(lengths, bins, capacity))
    least = -(-int(lengths.sum()) // capacity)
    population = sorted(population, key=rank, reverse=True)
    for _ in range(generations):
        if population[0].max(initial=-1) + 1 <= least:
            break
        one, other = rng.permutation(len(population))[:2]
        child = crossover(lengths, population[one], population[other], capacity, rng)
        population = sorted([*population, child], key=rank, reverse=True)[:len(population)]
    return population


def _settle(lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """First solutions: best fit from the longest piece down, with a little disorder in all but one."""
    nobody = np.full(len(lengths), -1)
    orders = [np.argsort(-lengths * (1 + spread * rng.random(len(lengths))), kind="stable") for spread in np.linspace(0, 0.3, size)]
    return [best_fit(lengths, nobody, order, capacity) for order in orders]


def pack_lengths(pieces: DataFrame, capacity: int, population: int = 4, generations: int = 12,
                 epochs: int = 2) -> DataFrame:
    """``piece_id, sequence_id, offset`` for rows of ``piece_id, length`` with lengths up to ``capacity``.

    Pieces are dealt into groups of ``GROUP``. Several islands evolve packings of the same group
    in different tasks; after each epoch every island's best packing migrates to the next island.
    In the end the best packing of each group counts. Pieces that fill a sequence stay alone.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    whole = pieces.where(F.col("length") >= capacity).select(
        "piece_id", (-1 - F.col("piece_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity).select("piece_id", "length")
    tasks = -(-rest.count() // (4 * GROUP)) or 1
    state = "team bigint, island int, piece_ids array<bigint>, lengths array<int>, packings array<array<int>>"

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        held, teams = pd.DataFrame({"piece_id": [], "length": []}, dtype="int64"), 0
        def team(rows: pd.DataFrame) -> pd.DataFrame:
            number = (TaskContext.get().partitionId() << 24) + teams
            lengths = rows["length"].to_numpy()
            packings = [[p.tolist() for p in _settle(lengths, capacity, population, np.random.default_rng((number, i)))]
                        for i in range(ISLANDS)]
            return pd.DataFrame({"team": number, "island": range(ISLANDS), "piece_ids": [rows["piece_id"].tolist()] * ISLANDS,
                                 "lengths": [lengths.tolist()] * ISLANDS, "packings": packings})
        for frame in frames:
            held = pd.concat([held, frame])
            while len(held) >= 2 * GROUP:  # what is left at the end is never a small rest
                yield team(held[:GROUP])
                held, teams = held[GROUP:], teams + 1
        if len(held):
            yield team(held)

    def epoch(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for i, row in frame.iterrows():
                    packings = [np.array(p, np.int64) for p in row["packings"]]
                    rng = np.random.default_rng((row["team"], row["island"], number))
                    best = evolve(np.array(row["lengths"]), packings, capacity, generations, rng)
                    row["packings"] = [p.tolist() for p in best]
                    yield row.to_frame().T
        return run

    def unfold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                bins, lengths = np.array(row.best, np.int64), np.array(row.lengths, np.int64)
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(lengths[order])
                starts = ends - lengths[order]
                first = np.unique(bins[order], return_index=True)[1]
                yield pd.DataFrame({"piece_id": np.array(row.piece_ids)[order], "sequence_id": row.team * 2 * GROUP + bins[order],
                                    "offset": starts - starts[first][bins[order]]})

    islands = cut_lineage(rest.repartition(tasks).mapInPandas(settle, state))
    ring = Window.partitionBy("team").orderBy("island")
    for number in range(epochs):
        evolved = cut_lineage(islands.repartition(max(1, tasks * 4 * ISLANDS)).mapInPandas(epoch(number), state))
        elite = F.coalesce(F.lag(F.col("packings")[0]).over(ring), F.first(F.col("packings")[0]).over(
            Window.partitionBy("team").orderBy(F.desc("island"))))
        islands = evolved.withColumn("packings", F.concat(F.slice("packings", 1, population - 1), F.array(elite)))
    best = F.min_by(F.struct("piece_ids", "lengths", F.col("packings")[0].alias("best")),
                    F.struct(F.array_max(F.col("packings")[0]), "island"))
    chosen = evolved.groupBy("team").agg(best.alias("won")).select("team", "won.*")
    return chosen.mapInPandas(unfold, "piece_id bigint, sequence_id bigint, offset bigint").union(whole)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``.

    Every document is its token ids and a separator; only those longer than ``capacity`` are
    cut. The pieces of a sequence lie side by side from offset 0. ``ids`` is read from storage
    only where it is used. A missing or empty text is the separator alone; documents without an
    id and repeated rows are packed like any other; no rows give no rows.
    """
    spark = docs.sparkSession
    out = f"{run_dir(spark, 'packing')}/pieces"
    token_pieces(docs, definition, capacity, doc_id, text).withColumns(
        {"ids_crc32": F.crc32("ids"), "piece_id": F.monotonically_increasing_id()}).write.parquet(out)
    pieces = spark.read.parquet(out)
    return pieces.join(cut_lineage(pack_lengths(pieces, capacity)), "piece_id").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")
