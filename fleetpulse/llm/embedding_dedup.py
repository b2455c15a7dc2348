"""Near-deduplication of embeddings using multi-table LSH, exact cosine similarity and connected components.

Identical vectors collapse into one weighted node. Only a 16-byte sketch is shuffled to every hash table; the
full vector goes only to the few buckets where the sketch found new candidates. Tasks return link counts
and a spanning forest rather than all matching pairs.

Vectors within half the threshold angle of a common centre are all linked, by the triangle inequality.
When such a *clique* skews a bucket, its internal links are counted without pairwise comparison, so the
cost of a large group of near-duplicates is linear in its size.
"""

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from fleetpulse.llm.buckets import build_tiles, unpack_tiles
from fleetpulse.llm.components import union_components, with_component_min
from fleetpulse.llm.hyperplanes import (
    SKETCH_WORDS,
    SignHash,
    as_matrix,
    group_by_length,
)
from fleetpulse.llm.tables import salted_left_join, written
from fleetpulse.runtime import shuffled

# Only the largest buckets contribute a clique centre. The rest are compared exhaustively, tile by tile.
MAX_CLIQUES = 512

# Prevents floating-point error from admitting a vector on the boundary of a clique.
CLIQUE_MARGIN = 1e-9


def _with_cliques(
    nodes: DataFrame, lsh: SignHash, threshold: float, part_size: int
) -> DataFrame:
    """Add `clique`: the index of the first centre within half the threshold angle, or null if there is none."""
    keyed = nodes.withColumn("key", lsh.keys(col("signs"), col("dimensions"))[0])
    buckets = keyed.groupBy("key").agg(
        count("*").alias("size"), min_by("node", xxhash64("digest")).alias("node")
    )
    oversized_buckets = (
        buckets.where(col("size") > part_size)
        .orderBy(desc("size"), "key")
        .take(MAX_CLIQUES)
    )
    if not oversized_buckets:
        return nodes.withColumn("clique", lit(None).cast("int"))
    centres = nodes.where(
        col("node").isin([bucket.node for bucket in oversized_buckets])
    )
    broadcast_centres = nodes.sparkSession.sparkContext.broadcast(
        [row.vector for row in centres.select("vector").collect()]
    )
    min_cosine = sqrt((1 + threshold) / 2) + CLIQUE_MARGIN

    @arrow_udf("int")
    def assign_clique(vectors: pa.Array) -> pa.Array:
        num_centres = len(broadcast_centres.value)
        is_near = np.zeros((len(vectors), num_centres), bool)
        for rows, matrix in group_by_length(
            pa.concat_arrays([pa.array(broadcast_centres.value, vectors.type), vectors])
        ):
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            is_centre = rows < num_centres
            is_near[np.ix_(rows[~is_centre] - num_centres, rows[is_centre])] = (
                matrix[~is_centre] @ matrix[is_centre].T >= min_cosine
            )
        return pa.array(is_near.argmax(axis=1), pa.int32(), mask=~is_near.any(axis=1))

    return written(nodes.withColumn("clique", assign_clique("vector")))


def _find_candidate_buckets(
    nodes: DataFrame, lsh: SignHash, part_size: int
) -> DataFrame:
    """Return (table, key, node) for the buckets where a node has candidate matches, based on sketches alone.

    If a node has the same candidates in several tables, only the first is kept, as the others add no new pairs.
    """
    sketch_exprs = {f"word_{i}": col("signs")[i] for i in range(SKETCH_WORDS)}
    sketch_cols = list(sketch_exprs)

    def filter_by_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in unpack_tiles(batches):
            node_ids = tiles.members.field("node").to_numpy()
            node_hashes = hash_array(node_ids + 1)
            candidate_checksums = np.zeros(len(node_ids), np.uint64)
            for a, b in lsh.candidates(
                tiles,
                np.column_stack([tiles.members.field(name) for name in sketch_cols]),
            ):
                np.add.at(candidate_checksums, a, node_hashes[b])
                np.add.at(candidate_checksums, b, node_hashes[a])
            columns = {
                "table": tiles.table,
                "key": tiles.key,
                "node": node_ids,
                "partners": candidate_checksums.view(np.int64),
            }
            yield pa.record_batch(columns).filter(candidate_checksums > 0)

    bucket_keys = posexplode(lsh.keys(col("signs"), col("dimensions"))).alias(
        "table", "key"
    )
    members = nodes.withColumns(sketch_exprs).select(
        bucket_keys, "node", "clique", *sketch_cols
    )
    candidates = build_tiles(members, part_size).mapInArrow(
        filter_by_sketch, "table int, key long, node long, partners long"
    )
    deduplicated = candidates.groupBy("node", "partners").agg(
        expr("min(table) AS table"), expr("min_by(key, table) AS key")
    )
    return deduplicated.select("table", "key", "node").distinct()


def _verified_links(
    nodes: DataFrame, lsh: SignHash, threshold: float, part_size: int
) -> DataFrame:
    """Verify candidates by cosine and return (a, b, links): a is connected to b and directly matches `links` other rows."""

    def split_by_dimension(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["key"].to_numpy() >> lsh.key_bits
            yield from (batch.filter(dims == dim) for dim in np.unique(dims))

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in unpack_tiles(split_by_dimension(batches)):
            node_ids, row_counts = (
                tiles.members.field(name).to_numpy() for name in ("node", "copies")
            )
            matrix = as_matrix(tiles.members.field("vector"))
            norms = np.linalg.norm(matrix, axis=1)
            roots = np.arange(len(node_ids))
            link_counts = np.zeros(len(node_ids), np.int64)
            for a, b in lsh.first_meetings(tiles, lsh.words_of(matrix)):
                is_similar = (
                    np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b])
                    >= threshold
                )
                a, b = a[is_similar], b[is_similar]
                np.add.at(link_counts, a, row_counts[b])
                np.add.at(link_counts, b, row_counts[a])
                union_components(roots, a, b)
            yield pa.record_batch(
                {"a": node_ids, "b": node_ids[roots], "links": link_counts}
            ).filter(link_counts > 0)

    payload = nodes.select("node", "clique", "copies", "vector")
    members = written(
        _find_candidate_buckets(nodes, lsh, part_size).join(shuffled(payload), "node")
    )
    return build_tiles(members, part_size).mapInArrow(
        verify_candidates, "a long, b long, links long"
    )


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Return the links within cliques, with the same schema as `_verified_links`."""
    members = nodes.where(col("clique").isNotNull())
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        "node AS a", "b", "size - copies AS links"
    )


def find_similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    miss: float = 1e-4,
    seed: int = 0,
    part_size: int = 256,
) -> DataFrame:
    """Return `id_col`, n_links (direct matches), component_id (smallest reachable id) and kept for each input row.

    Pairs with a double-precision cosine similarity below `threshold` are never linked. The false negative rate
    is at most `miss` for pairs at the threshold and far lower for more similar pairs, regardless of table size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of
    different lengths never match, and an oversized vector does not raise the cost of the others. Duplicate rows
    match each other. `kept` is true when the id equals `component_id`, so all tied rows are kept; a null id is
    kept only if all ids in its component are null. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss < 1):
        raise ValueError("threshold and miss must lie between 0 and 1")
    vector = col(vector_col)
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(size(vector), vector).alias("high")
    )
    # Spark's hash skips null elements, so vectors that contain one get a null digest.
    digest_or_null = when(~exists(vector, isnull), digest)
    hashed = vectors.select(
        col(id_col).alias("id"), digest_or_null.alias("digest"), vector.alias("vector")
    )
    row_digests = written(
        hashed.select("id", "digest", monotonically_increasing_id().alias("row"))
    )

    lsh = SignHash.sized_for(row_digests.count(), threshold, miss, seed)
    distinct = hashed.where(col("digest").isNotNull()).groupBy("digest")
    distinct = distinct.agg(
        F.min("id").alias("first"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    node_columns = {
        "node": monotonically_increasing_id(),
        "dimensions": size("vector"),
        "signs": lsh.signs(col("vector")),
    }
    nodes = written(distinct.withColumns(node_columns)).where(col("signs").isNotNull())
    nodes = _with_cliques(nodes, lsh, threshold, part_size)

    edges = written(
        _verified_links(nodes, lsh, threshold, part_size).union(_clique_links(nodes))
    )
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    with_degrees = nodes.join(shuffled(degrees), "node", "left").selectExpr(
        "node", "digest", "first", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    digest_components = with_component_min(with_degrees, edges, "first").select(
        "digest", "n_links", "least"
    )
    component_id = coalesce("least", "id")
    return salted_left_join(
        row_digests, digest_components, "digest", spread_by="row"
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
