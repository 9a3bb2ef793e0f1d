"""Near-duplicate vectors by an exact metric range join.

On the unit sphere, a cosine of at least c is a distance of at most
r = sqrt(2 - 2c).  Each vector lives in the cell of its nearest pivot.  By the
triangle inequality, a neighbour at home in another cell can only exist if that
cell's pivot is at most 2r farther away than the own one, and if the plane
half-way between both pivots is within r; the vector is copied to just those
cells.  So every cell can be joined alone and no pair is missed.

Equal vectors are joined as one, with their number.  A large cell is cut into
tiles of bounded size, each some vectors at home against some of all vectors
there, and a tile reports a link count and a component per vector, never its
pairs.

More pivots mean smaller cells but more copies at their borders.  Comparing within
cells grows with the square of a label's size, copying only with the size, so
the number of pivots that costs least rises with the table.  It is estimated from a
sample of `SAMPLE` vectors; the links found are the same whatever it is.

Nulls and odd input: a vector that is null, empty or zero, or holds a null or
non-finite component, links with nothing, nor does one without a label;
vectors of different length never link; repeated rows are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.storage import bounded_sample, settled

PIVOTS = (8, 16, 32, 64, 128, 256, 512, 1024)
SAMPLE = 4096
PLACED_AT_ONCE = 1 << 20  # distances to pivots held at a time
SLACK = 1e-7  # for rounding in distances; it only adds copies
HOME_TILE, TILE = 1024, 8192
_CELL = "label_key string, width int, cell int, vector_id bigint, copies bigint, vector binary, home boolean"


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of equal length as rows."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)


def _unit_bytes(vectors: pa.Array) -> pa.Array:
    """Each list scaled to length 1, as bytes; null where it can't be."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        v = values[a:b]
        top = np.abs(v).max() if b > a else 0.0
        ok = np.isfinite(top) and top > 0
        out.append(((v / top) / np.linalg.norm(v / top)).tobytes() if ok else None)
    return pa.array(out, pa.binary())


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label_key, vector) of every row; label_key and vector are null where it can't link."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit_bytes(batch.column(2))
            unit = pc.if_else(pc.is_valid(batch.column(1)), unit, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), unit], ["vec_id", "label_key", "vector"])

    return vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
    ).mapInArrow(convert, "vec_id bigint, label_key string, vector binary")


def _cells(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of every unit vector, and a mask of all cells where it may have neighbours."""
    squares = (pivots**2).sum(axis=1)
    to_pivot = np.sqrt(np.maximum(1 + squares - 2 * x @ pivots.T, 0))
    home = to_pivot.argmin(axis=1)
    nearest = to_pivot[np.arange(len(x)), home][:, None]
    between = np.sqrt(np.maximum(squares[:, None] + squares - 2 * pivots @ pivots.T, 0))[home]
    near = to_pivot - nearest <= 2 * radius + SLACK
    near &= to_pivot**2 - nearest**2 <= 2 * between * (radius + SLACK) + SLACK
    near[np.arange(len(x)), home] = True
    return home, near


def cheapest_pivots(
    sample: np.ndarray, radius: float, rows: float, squared_rows: float, home_tile: int = HOME_TILE, tile: int = TILE
) -> int:
    """How many of the first vectors of `sample` to take as pivots, so that tiles get the fewest rows.

    `rows` counts all vectors and `squared_rows` adds up the squares of the
    labels' sizes.  Shares of the cells are measured on the second half of the sample.
    """
    probes, best = sample[len(sample) // 2 :], (np.inf, PIVOTS[0])
    for count in PIVOTS:
        if count > PIVOTS[0] and count > len(sample) // 2:
            break
        home, near = _cells(probes, sample[:count], radius)
        at_home = np.bincount(home, minlength=near.shape[1]) / len(probes)
        present = near.mean(axis=0)
        cost = rows * (1 + present.sum()) + squared_rows * (at_home @ present) * (1 / home_tile + 1 / tile)
        best = min(best, (cost, count))
    return best[1]


def _placed(distinct: DataFrame, radius: float, pivots: int | None, home_tile: int, tile: int) -> DataFrame:
    """Every distinct vector in its home cell and in the cells where it may have neighbours."""
    by_width: dict[int, dict[bytes, None]] = {}
    for row in bounded_sample(distinct.select("vector"), "vector", SAMPLE).collect():
        by_width.setdefault(len(row.vector), {})[bytes(row.vector)] = None
    sizes = distinct.groupBy("label_key", F.length("vector").alias("width")).agg(F.count("*").cast("double").alias("n"))
    totals = {r.width: r for r in sizes.groupBy("width").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("n")).alias("squares"))
              .where(F.col("width").isin(list(by_width))).collect()}
    chosen = {}
    for width, vectors in by_width.items():
        sample = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
        count = pivots or cheapest_pivots(sample, radius, totals[width].rows, totals[width].squares, home_tile, tile)
        chosen[width] = sample[:count].copy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.binary_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                p = chosen.get(int(width), np.zeros((1, int(width) // 8)))  # a rare width is one cell
                for start in range(0, len(rows), max(PLACED_AT_ONCE // len(p), 1)):
                    part = batch.take(pa.array(rows[start : start + max(PLACED_AT_ONCE // len(p), 1)]))
                    home, near = _cells(_matrix(part.column("vector")), p, radius)
                    row, cell = np.nonzero(near)
                    part = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("label_key"),
                            pa.array(np.full(len(row), width, np.int32)),
                            pa.array(cell.astype(np.int32)),
                            part.column("vector_id"),
                            part.column("copies"),
                            part.column("vector"),
                            pa.array(home[row] == cell),
                        ],
                        ["label_key", "width", "cell", "vector_id", "copies", "vector", "home"],
                    )

    return distinct.select("label_key", "vector_id", "copies", "vector").mapInArrow(place, _CELL)


def _join_tile(min_cosine: float):
    def join(table: pa.Table) -> pa.Table:
        left = table.filter(table["as_home"])
        right = table.filter(pc.invert(table["as_home"]))
        nothing = pa.table({n: pa.array([], pa.int64()) for n in ("vector_id", "links", "low")})
        if not left.num_rows or not right.num_rows:
            return nothing
        left_ids, right_ids = left["vector_id"].to_numpy(), right["vector_id"].to_numpy()
        linked = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= min_cosine
        linked &= left_ids[:, None] != right_ids[None, :]
        some, others = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(some):
            return nothing
        linked = linked[np.ix_(some, others)]
        links = linked @ right["copies"].to_numpy()[others]
        left_low, right_low, last = left_ids[some], right_ids[others], np.iinfo(np.int64).max
        while True:  # the smallest id reachable within the tile
            before = left_low
            left_low = np.minimum(left_low, np.where(linked, right_low[None, :], last).min(axis=1))
            right_low = np.minimum(right_low, np.where(linked, left_low[:, None], last).min(axis=0))
            if (before == left_low).all():
                break
        return pa.table({
            "vector_id": np.concatenate([left_ids[some], right_ids[others]]),
            "links": np.concatenate([links, np.zeros(len(others), np.int64)]),
            "low": np.concatenate([left_low, right_low]),
        })

    return join


def _tiles(placed: DataFrame, home_tile: int, tile: int) -> DataFrame:
    """Every vector at home against every vector of its cell, in tiles of about the given sizes."""
    cell = ["label_key", "width", "cell"]
    sizes = placed.groupBy(*cell).agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("home") / home_tile)).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / tile).cast("int").alias("blocks"),
    )
    sized = placed.join(sizes, cell).withColumn("dealt", F.xxhash64("vector_id"))
    own = "cast(pmod(dealt, {0}) AS int)"
    at_home = sized.where("home").withColumns({
        "as_home": F.lit(True),
        "one": F.expr(own.format("home_blocks")),
        "other": F.explode(F.expr("sequence(0, blocks - 1)")),
    })
    present = sized.withColumns({
        "as_home": F.lit(False),
        "one": F.explode(F.expr("sequence(0, home_blocks - 1)")),
        "other": F.expr(own.format("blocks")),
    })
    return at_home.unionByName(present).select(*cell, "one", "other", "as_home", "vector_id", "copies", "vector")


def vector_links(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    pivots: int | None = None,
    home_tile: int = HOME_TILE,
    tile: int = TILE,
) -> DataFrame:
    """vec_id, `n_links`, `component_id` and `kept` for every row of (vec_id, embedding, label).

    Vectors of equal label are linked if their cosine, in double precision, is
    at least `min_cosine`.  `n_links` counts the other vectors linked directly;
    `component_id` is the smallest vec_id reachable, itself included; `kept`
    marks that vector.  `pivots` sets a number of pivots instead of the estimated one.
    """
    marked = settled(unit_vectors(vectors))
    distinct = settled(
        marked.where("vector IS NOT NULL")
        .groupBy("label_key", "vector")
        .agg(F.min("vec_id").alias("vector_id"), F.count("*").alias("copies"))
    )
    placed = _placed(distinct, float(np.sqrt(2 - 2 * min_cosine)), pivots, home_tile, tile)
    found = settled(
        _tiles(placed, home_tile, tile)
        .groupBy("label_key", "width", "cell", "one", "other")
        .applyInArrow(_join_tile(min_cosine), "vector_id bigint, links bigint, low bigint")
    )
    links = found.groupBy("vector_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("vector_id", "low")).toDF("vector_id", "component")
    classes = (
        distinct.join(links, "vector_id", "left")
        .join(components, "vector_id", "left")
        .select(
            "label_key", "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vector_id").alias("component_id"),
        )
    )
    return marked.join(classes, ["label_key", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
