"""Predefined corpus queries. Each takes `(spark, data_dir)` and applies one operator to a full table in `data_dir`."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from fleetpulse.filesystem import Folder
from fleetpulse.llm.embedding_dedup import find_similar_vectors
from fleetpulse.llm.exact_dedup import find_duplicates
from fleetpulse.llm.language_id import LanguageModel
from fleetpulse.llm.lexical_search import LexicalIndex
from fleetpulse.llm.packing import assemble_sequences, plan_packing
from fleetpulse.llm.piece_codec import PieceCodec
from fleetpulse.llm.quality import MIN_QUALITY_SCORE, QualityModel
from fleetpulse.llm.resharding import reshard
from fleetpulse.llm.shards import ShardedTable
from fleetpulse.llm.simhash import find_near_duplicates
from fleetpulse.llm.token_counts import token_count
from fleetpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    judge_urls,
    starter_labels,
)
from fleetpulse.llm.warc import build_capture_index, read_archives, write_archives
from fleetpulse.runtime import scratch_folder

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
CONTEXT_TOKENS = 4096
MATCHES_PER_ITEM = 20

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def duckdb_statement(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query. Only available for queries expressible in plain SQL."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text()


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in the held-out `fold`, based on the CRC-32 of its id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among texts that match after whitespace normalisation."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and group fingerprints within Hamming distance 4."""
    duplicates = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    ).drop("text_hash")


def balance_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Reshard the documents evenly by bytes, co-locating identical texts, and return each row's new location."""
    size = octet_length(_text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    source = ShardedTable.adopt(spark, f"{data_dir}/documents.parquet", n_shards)
    balanced = reshard(
        source,
        [1] * n_shards,
        f"{scratch_folder(spark).path}/shards",
        size,
        group=_text_or_empty(),
    ).table
    return balanced.read(
        doc_id=col("doc_id"),
        size=size,
        text_crc32=crc32(_text_or_empty().cast("binary")),
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a model trained on `labelled_urls` or the starter labels."""
    has_custom_labels = Folder(spark, data_dir).exists("labelled_urls.parquet")
    labelled = (
        read_corpus_table(spark, data_dir, "labelled_urls")
        if has_custom_labels
        else starter_labels(spark)
    )
    return judge_urls(
        read_corpus_table(spark, data_dir, "pages"), UrlModel.train(labelled), URL_RULES
    )


def pack_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Count the tokens of (doc_id, text) rows and return a sequence packing plan."""
    return plan_packing(
        docs.select(
            "doc_id",
            token_count(docs.sparkSession, col("text"), model_path).alias("n_tokens"),
        )
    )


def training_sequences(
    placements: DataFrame, docs: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Tokenize (doc_id, text) rows and assemble the sequences planned by `pack_documents`. `doc_id` must be unique."""
    token_ids = PieceCodec(docs.sparkSession, model_path).encode(col("text"))
    return assemble_sequences(placements, docs.select("doc_id", token_ids.alias("ids")))


def packed_sequences(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 4,096 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), model_path)


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether decoding reproduces the original text."""
    codec = PieceCodec(spark, model_path)
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id",
        codec.encode(col("text")).alias("ids"),
        sha2(_text_or_empty(), 256).alias("text_sha256"),
    )
    decoded = encoded.withColumn("decoded_sha256", sha2(codec.decode(col("ids")), 256))
    return decoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded_sha256",
        "decoded_sha256 = text_sha256 AS round_trip",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches at cosine similarity >= 0.95 and the canonical vector of its group."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the 4,096-token context window."""
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(_text_or_empty()).cast("long").alias("n_bytes"),
        token_count(spark, col("text"), model_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the archives back and index them."""
    folder = f"{scratch_folder(spark).path}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    return build_capture_index(read_archives(spark, folder)).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
        "error",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    prediction = LanguageModel.train(docs.filter(~is_held_out)).predict(
        spark, col("text")
    )
    predicted = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.selectExpr(
        "doc_id",
        "held_out",
        "prediction.language AS lang_pred",
        "prediction.score AS score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(0, folds=5)
    score = QualityModel.train(docs, labels.filter(~is_held_out)).score(col("text"))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item, to detect possible contamination."""
    index = LexicalIndex.build(
        read_corpus_table(spark, data_dir, "documents"),
        f"{scratch_folder(spark).path}/index",
    )
    return index.search(
        read_corpus_table(spark, data_dir, "benchmark"), MATCHES_PER_ITEM
    )
