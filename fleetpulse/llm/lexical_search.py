"""BM25 search over a corpus, using integer scores so that rankings and ties are deterministic.

Each task builds size-bounded inverted index shards from the documents it reads, so no text is shuffled
and a term that occurs in every document does not become a hot key. A search reads only the posting lists
of its terms, runs Block-Max MaxScore per shard and query block, and merges the per-shard top-k results.

A few pilot shards are searched first. A document scoring below a query's k-th best pilot hit cannot be in
the result, so the other shards prune against that threshold from the start and emit only hits that meet it.

The IDF weight of a term is floor(1000 * ln((2N + 2) / (2 df + 1))). See `postings` for terms and impacts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetpulse.filesystem import Folder, UniqueFolder
from fleetpulse.llm.max_score import ShardSearcher
from fleetpulse.llm.postings import BLOCKS_TYPE, CorpusSize, ShardBuilder, count_terms
from fleetpulse.llm.tables import broadcast_or_salted_join, written
from fleetpulse.runtime import prefilter_by_keys, shuffled, spread

POSTINGS_PER_SHARD = 1 << 21
QUERIES_PER_BLOCK = 1024
PILOT_FRACTION = 1 / 8

# Sentinel term for the row listing a shard's documents. It never occurs in text, and every query block requests it.
DOCUMENT_LIST = b""

# Grouping key: each group searches one shard for one query block.
SEARCH_KEY = ("segment", "shard", "block")


def _count_terms_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(count_terms(text.as_py()).items()) for text in texts],
        pa.map_(pa.binary(), pa.int64()),
    )


def _index_shards(
    batches: Iterable[pa.RecordBatch], columns: pa.Schema, postings_per_shard: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(batch["id"].to_pylist(), batch["text"])
    )
    for shard in count(TaskContext.get().partitionId() << 32):
        builder = ShardBuilder()
        for doc_id, text in rows:
            builder.add(doc_id, text.as_py())
            if len(builder.terms) >= postings_per_shard:
                break
        if not builder.ids:
            return
        documents_type = columns.field("documents").type
        documents, postings = builder.inverted(
            documents_type.value_type.field("id").type
        )
        header = {
            "shard": shard,
            "term": DOCUMENT_LIST,
            "df": len(documents),
            "documents": documents.to_pylist(),
        }
        yield pa.RecordBatch.from_pylist([header], columns)
        yield pa.record_batch(
            [
                pa.repeat(shard, len(postings)),
                *postings.columns,
                pa.nulls(len(postings), documents_type),
            ],
            columns,
        )


def _write_segment(
    docs: DataFrame, folder: str, segment_id: int, postings_per_shard: int
) -> None:
    """Index (id, text) rows into a staging folder, then publish it as a new index segment."""
    texts = docs.toDF("id", "text").withColumn("text", col("text").cast("binary"))
    documents_type = (
        f"array<struct<id: {texts.schema['id'].dataType.simpleString()}, length: long>>"
    )
    schema = StructType.fromDDL(
        f"shard long, term binary, df long, blocks {BLOCKS_TYPE}, documents {documents_type}"
    )
    build_shards = partial(
        _index_shards,
        columns=to_arrow_schema(schema),
        postings_per_shard=postings_per_shard,
    )
    staging_folder = UniqueFolder(docs.sparkSession, folder, "_draft-")
    try:
        texts.mapInArrow(build_shards, schema).write.parquet(staging_folder.path)
        staging_folder.publish_as(f"segment={segment_id}")
    finally:
        staging_folder.discard()


def _search_shard(
    rows: pa.Table, corpus: CorpusSize, k: int, columns: pa.Schema
) -> pa.Table:
    """Return a shard's top-k hits for each query in a block, given its document list, thresholds and posting lists."""
    postings = rows.filter(pc.is_valid(rows["blocks"])).combine_chunks()
    if not len(postings):
        return columns.empty_table()
    documents = pc.list_flatten(rows["documents"])
    searcher = ShardSearcher(
        postings["blocks"], pc.struct_field(documents, "length").to_numpy(), corpus
    )

    query_terms = pc.list_flatten(postings["askers"])
    list_ids = pc.list_parent_indices(postings["askers"]).to_numpy()
    weights = (
        pc.struct_field(query_terms, "repeats").to_numpy()
        * postings["weight"].to_numpy()[list_ids]
    )
    queries = (
        pc.struct_field(query_terms, "query")
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    query_indices = queries.indices.to_numpy()
    threshold_by_query = {
        entry["query"]: entry["floor"]
        for entry in pc.list_flatten(rows["floors"]).to_pylist()
    }
    thresholds = [
        threshold_by_query.get(query, 0) for query in queries.dictionary.to_pylist()
    ]
    hits = [
        (query, document, score)
        for query, term_indices in enumerate(
            np.split(query_indices.argsort(), np.bincount(query_indices).cumsum()[:-1])
        )
        for score, document in searcher.best(
            list_ids[term_indices], weights[term_indices], k, thresholds[query]
        )
    ]
    query, document, score = np.array(hits, np.int64).reshape(-1, 3).T
    block = pa.repeat(rows["block"][0], len(hits))
    doc_ids = pc.struct_field(documents, "id").take(document)
    return pa.table([block, queries.dictionary.take(query), doc_ids, score], columns)


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query with their `rank`. Each task keeps only its local top-k before the shuffle."""
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _with_score_thresholds(query_terms: DataFrame, kth_hits: DataFrame) -> DataFrame:
    """Add thresholds (`floors`) to each block's DOCUMENT_LIST row. Uses score - 1 because a smaller id wins a tie."""
    threshold = struct("query", (col("score") - 1).alias("floor"))
    thresholds = kth_hits.groupBy("block").agg(collect_list(threshold).alias("floors"))
    return written(
        query_terms.join(
            shuffled(thresholds.withColumn("term", lit(DOCUMENT_LIST))),
            ["block", "term"],
            "left",
        )
    )


@dataclass(frozen=True)
class LexicalIndex:
    """Snapshot of the inverted index in `folder` at load time. Each `build` or `add` call writes one segment.

    `lists` has one row per shard and term: segment, shard, term, df, blocks and, for DOCUMENT_LIST, documents.
    """

    folder: str
    segments: int
    lists: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        postings_per_shard: int = POSTINGS_PER_SHARD,
    ) -> "LexicalIndex":
        """Build a full-text index in a new `folder` with a single pass over `docs`.

        Texts that are null or have no terms are skipped. Duplicate rows are indexed as separate documents,
        ids may be null, and other columns are ignored. An empty table produces an empty index.
        """
        if Folder(docs.sparkSession, folder).find("[^_.]*"):
            raise FileExistsError(f"{folder} is not empty")
        _write_segment(docs.select(id_col, text_col), folder, 0, postings_per_shard)
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        if not (
            paths := [
                f"{folder}/{name}" for name in Folder(spark, folder).find("segment=*")
            ]
        ):
            raise FileNotFoundError(f"{folder} holds no index")
        return cls(
            folder, len(paths), spark.read.option("basePath", folder).parquet(*paths)
        )

    @property
    def id_type(self) -> DataType:
        return self.lists.schema["documents"].dataType.elementType["id"].dataType

    @cached_property
    def corpus(self) -> CorpusSize:
        term_count = aggregate(
            "documents.length", lit(0).cast("long"), lambda acc, length: acc + length
        )
        totals = (
            self.lists.where(col("term") == DOCUMENT_LIST)
            .agg(F.sum("df"), F.sum(term_count))
            .first()
        )
        return CorpusSize(*(total or 0 for total in totals))

    def add(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        postings_per_shard: int = POSTINGS_PER_SHARD,
    ) -> "LexicalIndex":
        """Append `docs` as in `build` and return the index. Rankings match a full rebuild; no shard is rewritten.

        The append is atomic. If a segment has been added since this index was loaded, raises FileExistsError
        and changes nothing. An id that is already indexed is added as a separate document.
        """
        spark = docs.sparkSession
        texts = docs.select(id_col, text_col)
        if texts.schema[0].dataType != self.id_type:
            raise ValueError(
                f"{id_col} must be of type {self.id_type.simpleString()}, like the ids in the index"
            )
        _write_segment(texts, self.folder, self.segments, postings_per_shard)
        return self.load(spark, self.folder)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        id_col: str = "item_id",
        text_col: str = "text",
        queries_per_block: int = QUERIES_PER_BLOCK,
        pilot_share: float = PILOT_FRACTION,
    ) -> DataFrame:
        """Return each query's exact top `k` documents with a positive score, as (`id_col`, rank, doc_id, score).

        Terms are weighted by their frequency in the query. Ties are broken by ascending doc_id, nulls last.
        `queries` is deduplicated, and texts that share an id (including null) form one query. Null, empty and
        unmatched queries return no rows. Other columns are ignored. `pilot_share`, the fraction of shards
        searched first, affects performance but never the result.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_terms = self._weighted_terms(
            queries.select(id_col, text_col).toDF("query", "text"), queries_per_block
        )
        query_type = queries.select(id_col).schema[0].dataType
        thresholds_type = ArrayType(
            StructType().add("query", query_type).add("floor", "long")
        )
        schema = (
            StructType()
            .add("block", "long")
            .add("query", query_type)
            .add("doc_id", self.id_type)
        )
        schema = schema.add("score", "long")
        corpus = self.corpus
        arrow_schema = to_arrow_schema(schema)

        def search_shard(rows: pa.Table) -> pa.Table:
            return _search_shard(rows, corpus, k, arrow_schema)

        def get_shard_hits(postings: DataFrame, terms: DataFrame) -> DataFrame:
            matched = broadcast_or_salted_join(
                postings.drop("df"), terms, "term", spread_by="shard"
            ).where("block IS NOT NULL")
            return (
                spread(matched, *SEARCH_KEY)
                .groupBy(*SEARCH_KEY)
                .applyInArrow(search_shard, schema)
            )

        (last_shard,) = self.lists.select(F.max("shard")).first()
        is_pilot = col("shard") <= int(pilot_share * (last_shard or 0))
        pilot_terms = query_terms.withColumn("floors", lit(None).cast(thresholds_type))
        pilot_hits = written(
            _merge_top_k(get_shard_hits(self.lists.where(is_pilot), pilot_terms), k)
        )
        other_hits = get_shard_hits(
            self.lists.where(~is_pilot),
            _with_score_thresholds(query_terms, pilot_hits.where(col("rank") == k)),
        )
        ranked = _merge_top_k(pilot_hits.drop("rank").union(other_hits), k)
        return ranked.select(col("query").alias(id_col), "rank", "doc_id", "score")

    def _weighted_terms(self, queries: DataFrame, queries_per_block: int) -> DataFrame:
        """Return the terms in each query block that can contribute to a score, as (block, term, askers, weight)."""
        n_blocks = max(1, ceil(queries.count() / queries_per_block))
        term_counts = arrow_udf(_count_terms_batch, "map<binary, long>")(
            col("text").cast("binary")
        )
        terms = queries.distinct().select(
            "query", explode(term_counts).alias("term", "repeats")
        )
        terms = terms.groupBy("query", "term").agg(F.sum("repeats").alias("repeats"))
        grouped_terms = terms.groupBy(
            pmod(xxhash64("query"), lit(n_blocks)).alias("block"), "term"
        )
        query_terms = written(
            grouped_terms.agg(collect_list(struct("query", "repeats")).alias("askers"))
        )

        doc_freqs = (
            prefilter_by_keys(self.lists, query_terms.select("term"))
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        idf_ratio = (2 * self.corpus.documents + 2) / (2 * doc_freqs.df + 1)
        weights = doc_freqs.select("term", floor(1000 * ln(idf_ratio)).alias("weight"))
        sentinel_terms = query_terms.select(
            "block", lit(DOCUMENT_LIST).alias("term")
        ).distinct()
        weighted_terms = query_terms.join(shuffled(weights), "term").where("weight > 0")
        return written(
            weighted_terms.unionByName(sentinel_terms, allowMissingColumns=True)
        )
