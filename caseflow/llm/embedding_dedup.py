"""Link near-duplicate embeddings with random-hyperplane hashing.

The side of a random hyperplane on which a vector lies is one bit; two vectors
differ in it with probability angle / pi.  Vectors that agree in all bits of a
table share a bucket there, and with many tables a close pair meets somewhere
almost surely.  The more vectors there are, the more bits a bucket takes, so that
chance company in it stays level, and the more tables make up for it.
A further 256 bits travel with each entry, so that pairs that can't be close are
dropped before any vector is fetched.  Exact cosines decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.storage import read_corpus, stored
from caseflow.llm.symbols import mix
from caseflow.session import ship_package

LEAST_BITS, SKETCH_BITS = 16, 256
# Vectors of unrelated directions that share a bucket, on average at most.
BUCKET_LOAD = 16
# Chance that a pair right at the cosine asked for shares no bucket at all.
MISSED = 3.1e-6
VECTORS_AT_ONCE = 2_000


def hash_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """How many tables of how many bits to use for so many vectors."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, vectors) / BUCKET_LOAD)))
    together = (1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi) ** bits
    return (math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1), bits


def most_differing_bits(cosine: float, bits: int = SKETCH_BITS) -> int:
    """Bits in which two vectors of this cosine differ at most, six standard deviations out."""
    p = float(np.arccos(np.clip(cosine, -1, 1)) / np.pi)
    return int(np.ceil(bits * p + 6 * np.sqrt(bits * p * (1 - p))))


def _unit_rows(column: pa.Array) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for vectors that can't be compared."""
    out: list[np.ndarray | None] = []
    for value in column:
        vector = None
        if value.is_valid and len(value.values) and value.values.null_count == 0:
            raw = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            top = np.max(np.abs(raw))
            if np.isfinite(top) and top > 0:
                raw = raw / top
                vector = raw / np.sqrt(raw @ raw)
        out.append(vector)
    return out


def _identity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [None if v is None else hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest() for v in _unit_rows(batch.column("embedding"))]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(keys, pa.binary())], names=["vec_id", "same"])


def _buckets(tables: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, VECTORS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, VECTORS_AT_ONCE)):
            ids = batch.column("vec_id").to_numpy()
            rows = _unit_rows(batch.column("embedding"))
            for size in {len(v) for v in rows if v is not None}:
                at = np.array([k for k, v in enumerate(rows) if v is not None and len(v) == size])
                planes = np.random.default_rng(size).standard_normal((size, tables * bits + SKETCH_BITS))
                sides = np.stack([rows[k] for k in at]) @ planes > 0
                own = np.packbits(sides[:, : tables * bits].reshape(len(at), tables, bits), axis=2)
                code = np.zeros((len(at), tables), np.uint64)
                for k in range(own.shape[2]):
                    code = code << np.uint64(8) | own[:, :, k]
                key = mix(code + mix(np.arange(tables, dtype=np.uint64) + np.uint64(size * 4096)))
                sketch = np.packbits(sides[:, tables * bits :], axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[at], tables)), pa.array(key.reshape(-1).view(np.int64)), *(pa.array(np.repeat(sketch[:, k], tables)) for k in range(4))],
                    names=["vec_id", "bucket", "s0", "s1", "s2", "s3"],
                )

    return run


def _close(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _unit_rows(batch.column("va")), _unit_rows(batch.column("vb"))
            keep = [float(x @ y) >= cosine for x, y in zip(a, b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` and label their groups.

    Takes vec_id (whole numbers) and embedding (an array of numbers); other
    columns are ignored.  Returns vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable, itself included)
    and kept, true for the one that stands for its group.

    Vectors of equal direction are one node with a count, so a mass of copies
    makes no pairs.  NULL, empty or zero vectors, vectors with a NULL or
    non-finite component, and vectors of different length link with nothing.
    Rows with a NULL id aren't linked; a repeated row counts as another vector.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.selectExpr("cast(vec_id as long) as vec_id", "embedding")
    named = stored(vectors.mapInArrow(_identity, "vec_id long, same binary"), "vector-keys")
    nodes = named.where("same is not null and vec_id is not null").groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "vector-nodes")
    own = stored(vectors.join(nodes.select(F.col("node").alias("vec_id")), "vec_id", "left_semi").dropDuplicates(["vec_id"]), "distinct-vectors")

    placed = stored(own.mapInArrow(_buckets(*hash_sizes(own.count(), cosine)), "vec_id long, bucket long, s0 long, s1 long, s2 long, s3 long"), "vector-buckets")
    differing = " + ".join(f"bit_count(x.s{k} ^ y.s{k})" for k in range(4))
    pairs = (
        placed.alias("x")
        .join(placed.alias("y"), F.expr(f"x.bucket = y.bucket and x.vec_id < y.vec_id and {differing} <= {most_differing_bits(cosine)}"))
        .select(F.col("x.vec_id").alias("a"), F.col("y.vec_id").alias("b"))
        .distinct()
    )
    a = own.select(F.col("vec_id").alias("a"), F.col("embedding").alias("va"))
    b = own.select(F.col("vec_id").alias("b"), F.col("embedding").alias("vb"))
    links = stored(pairs.join(a, "a").join(b, "b").mapInArrow(_close(cosine), "a long, b long"), "vector-links")

    both = links.unionAll(links.select("b", "a")).toDF("node", "other")
    degree = both.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("others"))
    labelled = (
        nodes.join(degree, "node", "left")
        .join(connected_components(links), "node", "left")
        .select("same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    out = named.withColumn("same", F.expr("if(vec_id is null, null, same)")).join(labelled, "same", "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True)))


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_corpus(spark, folder, "embeddings"))
