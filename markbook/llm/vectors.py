"""Near-duplicate embeddings by iterative quantisation.

Learned rotations turn vectors into balanced binary codes.  Codes are looked up in several Hamming
tables, one for each slice of each code, within one bit of the slice; vectors that meet and whose
whole codes are close are compared by exact cosine, block by block.  How many rotations that takes
depends on the vectors: partners planted just at the wanted cosine tell when nearly all would meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored
from markbook.llm.components import connected_components

TRAINING_ROWS = 10_000  # vectors that the rotations are learned from, at most
FEW = 100               # up to so many vectors of one length are all compared, without rotations
WANTED_RECALL = 0.98   # of planted partners, before rotations stop being added
LEAST_ROTATIONS, MOST_ROTATIONS = 3, 48
CODE_BITS = 64          # of each rotation's code
LEAST_SLICE_BITS = 16   # slices widen with the table, so that a bucket holds about as many vectors at any size
ROUNDS = 30
BLOCK = 1_000           # vectors compared with as many others at once
BUNDLE = 400            # rows of small buckets compared in one go


def learn_rotation(vectors: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection to CODE_BITS dimensions whose signs lose as little as possible.

    Each ``seed`` leads to another projection, whose codes lose other pairs.
    """
    rng = np.random.default_rng(seed)
    width = vectors.shape[1]
    mean = vectors.mean(0)
    _, axes = np.linalg.eigh((vectors - mean).T @ (vectors - mean))
    axes = axes[:, ::-1][:, :CODE_BITS]
    if width < CODE_BITS:  # further bits are signs along random directions
        axes = np.column_stack([axes, rng.normal(size=(width, CODE_BITS - width)) / np.sqrt(width)])
    projected = (vectors - mean) @ axes
    rotation = np.linalg.qr(rng.normal(size=(CODE_BITS, CODE_BITS)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation), full_matrices=False)
        rotation = left @ right
    return mean, axes @ rotation


def _codes(units: np.ndarray, mean: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One 64-bit code for each row and rotation."""
    return np.packbits((units - mean) @ rotations > 0, axis=1).view(np.int64)


def _ones(codes: np.ndarray) -> np.ndarray:
    """How many of the 64 bits are set; of signed numbers numpy would count those of the absolute value."""
    return np.bitwise_count(codes.view(np.uint64))


def planted_partners(units: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For each row a vector at ``cosine`` to it, in the direction of another row: partners share
    whatever all vectors have in common, as real ones do."""
    aside = np.roll(units, 1, axis=0) + 1e-3 * rng.normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * units + np.sqrt(1 - cosine**2) * aside


def learn_tables(units: np.ndarray, cosine: float, slice_bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean, rotations side by side, and how many bits the codes of partners may differ in.

    Rotations are added until WANTED_RECALL of the planted partners meet in some table.
    """
    rng = np.random.default_rng(17)
    some = units[rng.permutation(len(units))[:2_000]]
    partners = planted_partners(some, cosine, rng)
    rotations, apart = [], []
    met, most = np.zeros(len(some), bool), 0
    while len(rotations) < LEAST_ROTATIONS or met.mean() < WANTED_RECALL and len(rotations) < MOST_ROTATIONS:
        mean, rotation = learn_rotation(units, 3 + len(rotations))
        rotations.append(rotation)
        apart.append((_codes(some, mean, rotation) ^ _codes(partners, mean, rotation))[:, 0])
        most = int(np.quantile(_ones(np.concatenate(apart)), 0.995))
        met = np.zeros(len(some), bool)
        for code in apart:
            for low in range(0, CODE_BITS - slice_bits + 1, slice_bits):
                met |= (np.bitwise_count(code >> low & (2**slice_bits - 1)) <= 1) & (_ones(code) <= most)
    return mean, np.column_stack(rotations), most


def _units(column: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1; scaled first, so that no square over- or underflows."""
    rows = np.stack(column.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable over links) and kept (the vector is its component's smallest).  Vectors that are null
    or zero or hold null or non-finite components link to nothing; others link to vectors of their
    own length.  Equal vectors are merged before the search and counted as often as they occur, also
    under the same id.  A table with null ids or without rows is fine; every row gives one row, and
    those without an id link to nothing.
    """
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    good = (F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("v", lambda x: x != 0))
    usable = rows.where(F.coalesce(good, F.lit(False)))
    copies = stored(usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    widths = copies.groupBy(F.size("v").alias("width")).count().collect()
    if not widths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    slice_bits = max(LEAST_SLICE_BITS, int(np.ceil(np.log2(max(r["count"] for r in widths)))))
    slices = CODE_BITS // slice_bits
    learned = {}
    for width in (r["width"] for r in widths if r["count"] > FEW):
        sample = copies.where(F.size("v") == width).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("v").toPandas()
        learned[width] = learn_tables(_units(sample["v"]), cosine, slice_bits)
    rotations = max((r.shape[1] // CODE_BITS for _, r, _ in learned.values()), default=1)
    most_apart = max((most for *_, most in learned.values()), default=0)

    @F.pandas_udf("array<long>")
    def encode(v: pd.Series) -> pd.Series:
        codes, lengths = np.zeros((len(v), rotations), np.int64), v.map(len).to_numpy()
        for width in learned.keys() & set(lengths):
            mean, own, _ = learned[width]
            found = _codes(_units(v[lengths == width]), mean, own)
            codes[lengths == width, :found.shape[1]] = found
            codes[lengths == width, found.shape[1]:] = found[:, :1]  # tables that this length doesn't need
        return pd.Series(list(codes), dtype="object")

    codes = stored(copies.select("id", F.size("v").cast("long").alias("width"), encode("v").alias("codes")), "codes")
    tables = F.array(*(F.struct(F.lit(i).alias("slice"), F.col("codes")[i // slices].alias("code"), F.shiftright(
        F.col("codes")[i // slices], slice_bits * (i % slices)).bitwiseAND(2**slice_bits - 1).alias("key")) for i in range(rotations * slices)))
    home = (codes.select("id", "width", F.explode(tables).alias("t"))
            .select("id", "t.code", "t.slice", (F.col("t.key") + F.col("width") * 2**slice_bits).alias("key")))
    flips = F.array(F.lit(0), *(F.lit(1 << b) for b in range(slice_bits)))
    probe = home.select("id", "code", "slice", F.explode(F.transform(flips, lambda f: F.col("key").bitwiseXOR(f))).alias("key"))

    def meeting(one: DataFrame, other: DataFrame) -> DataFrame:
        """Rows of ``one`` that have a close code of another vector in the same bucket."""
        return one.alias("x").join(other.alias("y"), (F.col("x.slice") == F.col("y.slice")) & (F.col("x.key") == F.col("y.key"))
                                   & (F.col("x.id") != F.col("y.id"))
                                   & (F.bit_count(F.col("x.code").bitwiseXOR(F.col("y.code"))) <= most_apart), "left_semi")

    asking = stored(meeting(probe, home), "asking")
    asked = meeting(home, asking)
    both = stored(asking.withColumn("asks", F.lit(True)).union(asked.withColumn("asks", F.lit(False))), "buckets")
    sizes = both.groupBy("slice", "key").agg(
        F.ceil(F.count_if("asks") / BLOCK).cast("int").alias("asking_blocks"), F.ceil(F.count_if(~F.col("asks")) / BLOCK).cast("int").alias("asked_blocks"))
    # Every block of askers meets every block of the asked; a vector goes to all blocks of the other side.
    all_of = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    blocks = (both.join(sizes, ["slice", "key"])
              .withColumn("asking_block", F.explode(F.when(F.col("asks"), own("asking_blocks")).otherwise(all_of("asking_blocks"))))
              .withColumn("asked_block", F.explode(F.when(F.col("asks"), all_of("asked_blocks")).otherwise(own("asked_blocks"))))
              .withColumn("bundle", F.when((F.col("asking_blocks") > 1) | (F.col("asked_blocks") > 1), -1 - F.col("key"))
                          .otherwise(F.pmod(F.xxhash64("key"), F.lit(both.count() // (rotations * slices * BUNDLE) + 1))))
              .join(copies.join(codes, "id"), "id").select("slice", "width", "key", "bundle", "asking_block", "asked_block", "asks", "id", "codes", "copies", "v"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links of each asker to the asked, counted in the first table where the two can meet."""
        ask, give = group[group["asks"]], group[~group["asks"]]
        if ask.empty or give.empty:
            return pd.DataFrame({"id": [], "linked": [], "other": []})
        table = int(group["slice"].iloc[0])
        linked = _units(ask["v"]) @ _units(give["v"]).T >= cosine
        linked &= ask["id"].to_numpy()[:, None] != give["id"].to_numpy()[None, :]
        linked &= ask["key"].to_numpy()[:, None] == give["key"].to_numpy()[None, :]
        one, other = np.nonzero(linked)
        apart = np.stack(ask["codes"].to_numpy())[one] ^ np.stack(give["codes"].to_numpy())[other]
        close = _ones(apart) <= most_apart
        here = close[:, table // slices].copy()
        for earlier in range(table):
            bits = apart[:, earlier // slices] >> (slice_bits * (earlier % slices)) & (2**slice_bits - 1)
            here &= (np.bitwise_count(bits) > 1) | ~close[:, earlier // slices]
        linked[one, other] = here
        # Tie every asked vector to its first asker, and every asker to those first askers: as few
        # rows as will keep together whatever is linked here.
        asked = np.flatnonzero(linked.any(0))
        ids, first = ask["id"].to_numpy(), linked.argmax(0)
        heads = np.unique(first[asked])
        ties = [(ids[h], ids[a]) for h in heads for a in np.flatnonzero(linked[:, asked[first[asked] == h]].any(1))]
        ties = np.array(ties, np.int64).reshape(-1, 2)
        return pd.concat([
            pd.DataFrame({"id": ids, "linked": linked @ give["copies"].to_numpy(), "other": ids}),
            pd.DataFrame({"id": give["id"].to_numpy()[asked], "linked": 0, "other": ids[first[asked]]}),
            pd.DataFrame({"id": ties[:, 0], "linked": 0, "other": ties[:, 1]})])

    links = stored(blocks.groupBy("slice", "width", "bundle", "asking_block", "asked_block").applyInPandas(
        compare, "id long, linked long, other long").where("linked > 0 OR id <> other"), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    merged = (copies.join(counts, "id", "left").join(groups.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
              .select("v", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    found = rows.alias("r").join(merged.alias("m"), (F.col("r.v") == F.col("m.v")) & F.col("r.vec_id").isNotNull(), "left")
    return (found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
