"""Compare ranked search with brute-force scoring of every document. The texts are synthetic."""

import re
from collections import Counter
from math import floor, log
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from fleetpulse.llm.lexical_search import LexicalIndex
from fleetpulse.llm.max_score import ShardSearcher
from fleetpulse.llm.postings import (
    CorpusSize,
    ShardBuilder,
    compute_impacts,
    decode_postings,
)
from fleetpulse.llm.queries import benchmark_matches, duckdb_statement
from tests.llm.support import DOCS_DDL, EDGE_CASE_TEXTS, create_df, sort_rows
from tests.support import assert_tables_equal, plan_of, collect_sorted_rows

QUERIES_DDL = "item_id long, text string"


def terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, doc_terms) for doc_id, text in docs if (doc_terms := terms(text))
    ]
    num_docs = len(tokenized_docs)
    total_length = sum(doc_terms.total() for _, doc_terms in tokenized_docs)
    doc_freqs = Counter(term for _, doc_terms in tokenized_docs for term in doc_terms)
    rows = []

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        norm = 75 + 25 * doc_terms.total() * num_docs // total_length
        return sum(
            query_terms[term]
            * floor(1000 * log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * n // (1000 * n + 12 * norm))
            for term, n in doc_terms.items()
        )

    for item_id, text in queries:
        query_terms = terms(text)
        ranked = sorted(
            (-score(query_terms, doc_terms), doc_id is None, doc_id)
            for doc_id, doc_terms in tokenized_docs
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return sort_rows(rows)


def generate_skewed_text(rng: Random, max_words: int) -> str:
    return " ".join(
        f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, max_words))
    )


def inverted(texts: list[bytes]) -> tuple[np.ndarray, pa.RecordBatch]:
    builder = ShardBuilder()
    for doc_id, text in enumerate(texts):
        builder.add(doc_id, text)
    documents, postings = builder.inverted(pa.int64())
    return documents["length"].to_numpy(), postings


def test_blocks_round_trip_large_gaps_and_frequencies_and_store_maxima():
    texts = [b"rare " * 3_000_000 + b"all", *[b"all"] * 17_000, b"all " * 200 + b"rare"]
    lengths, postings = inverted(texts)
    norms = CorpusSize.of(lengths).norms(lengths)
    for term, blocks in zip(
        postings["term"].to_pylist(), postings["blocks"].to_pylist()
    ):
        block_ids, doc_ids, frequencies = decode_postings(
            [block["data"] for block in blocks]
        )
        expected = [
            (doc_id, text.count(term))
            for doc_id, text in enumerate(texts)
            if term in text
        ]
        assert [*zip(doc_ids, frequencies)] == expected
        for block_id, block in enumerate(blocks):
            in_block = block_ids == block_id
            assert block["last"] == doc_ids[in_block].max()
            assert (
                block["peak"]
                == compute_impacts(
                    frequencies[in_block], norms[doc_ids[in_block]]
                ).max()
            )


def test_pruning_preserves_top_k_and_skips_most_blocks():
    rng = Random(1)
    docs = [(doc_id, generate_skewed_text(rng, 60)) for doc_id in range(20_000)]
    queries = [(item_id, generate_skewed_text(rng, 30)) for item_id in range(12)]
    lengths, postings = inverted([text.encode() for _, text in docs])
    searcher = ShardSearcher(postings["blocks"], lengths, CorpusSize.of(lengths))
    term_to_id = {term: i for i, term in enumerate(postings["term"].to_pylist())}
    weights = np.floor(
        1000 * np.log((2 * len(docs) + 2) / (2 * postings["df"].to_numpy() + 1))
    ).astype(int)

    def search_top_k(text: str, k: int) -> list[tuple[int, int]]:
        term_ids, term_counts = np.array(
            [
                (term_to_id[term], n)
                for term, n in terms(text).items()
                if term in term_to_id
            ]
        ).T
        return sorted(
            searcher.best(term_ids, weights[term_ids] * term_counts, k),
            key=lambda hit: (-hit[0], hit[1]),
        )

    actual = [
        (item_id, rank, doc_id, score)
        for item_id, text in queries
        for rank, (score, doc_id) in enumerate(search_top_k(text, 5), 1)
    ]
    assert actual == reference_search(docs, queries, 5)

    searcher.decompressed = 0
    search_top_k(docs[0][1], 1)
    assert (
        searcher.decompressed
        < sum(len(postings["blocks"][term_to_id[term]]) for term in terms(docs[0][1]))
        / 4
    )


def test_score_threshold_skips_blocks_and_keeps_higher_scoring_hits():
    rng = Random(5)
    texts = [generate_skewed_text(rng, 60) for _ in range(20_000)]
    lengths, postings = inverted([text.encode() for text in texts])
    term_ids = np.array(
        [
            i
            for i, term in enumerate(postings["term"].to_pylist())
            if term in terms(texts[-1])
        ]
    )
    weights = np.floor(
        1000
        * np.log((2 * len(texts) + 2) / (2 * postings["df"].to_numpy()[term_ids] + 1))
    ).astype(int)
    baseline, thresholded = (
        ShardSearcher(postings["blocks"], lengths, CorpusSize.of(lengths))
        for _ in range(2)
    )

    hits = sorted(baseline.best(term_ids, weights, 20))
    threshold = hits[-3][0] - 1

    assert sorted(thresholded.best(term_ids, weights, 20, threshold)) == [
        hit for hit in hits if hit[0] > threshold
    ]
    assert thresholded.decompressed < baseline.decompressed


@pytest.mark.parametrize("pilot_share", [0, 0.4, 1])
def test_pilot_pass_preserves_ties_and_matches_in_later_shards(
    spark, tmp_path, pilot_share
):
    """IDs decrease across shards, and some terms occur only once in the first shard, or only in the last."""
    texts = [
        "scarce",
        *["same copy", "other words", "more of the same"] * 40,
        "scarce and longer",
        "late",
        "late",
    ]
    docs = [(None, "same copy"), *((-i, text) for i, text in enumerate(texts))]
    queries = [(1, "same copy"), (None, "other"), (2, "scarce"), (3, "late")]
    index = LexicalIndex.build(
        create_df(spark, DOCS_DDL, docs).coalesce(1),
        str(tmp_path / "index"),
        postings_per_shard=40,
    )
    actual = index.search(
        create_df(spark, QUERIES_DDL, queries), 3, pilot_share=pilot_share
    )
    assert collect_sorted_rows(actual) == reference_search(docs, queries, 3)


@pytest.mark.parametrize(
    "corpus",
    [(10**12, 10**12), (500, 12_000), (10**6, 10**12)],
    ids=["short", "alike", "long"],
)
def test_block_maxima_are_upper_bounds_for_any_corpus_statistics(corpus):
    rng = Random(3)
    lengths, postings = inverted(
        [
            *(generate_skewed_text(rng, 60).encode() for _ in range(400)),
            b"w1 " * 500_000 + b"w2",
        ]
    )
    searcher = ShardSearcher(postings["blocks"], lengths, CorpusSize(*corpus))
    block_ids, doc_ids, frequencies = decode_postings(searcher.data)
    assert searcher.norms.tolist() == [
        75 + 25 * length * corpus[0] // corpus[1] for length in lengths.tolist()
    ]
    assert (
        compute_impacts(frequencies, searcher.norms[doc_ids])
        <= searcher.peaks[block_ids]
    ).all()


def test_incremental_index_matches_full_build_and_appends_are_atomic(spark, tmp_path):
    rng = Random(4)
    index_dir = str(tmp_path / "index")
    short_docs, long_docs = (
        [(2 * n + offset, generate_skewed_text(rng, max_words)) for n in range(400)]
        for offset, max_words in enumerate((8, 300))
    )
    queries = [(item_id, generate_skewed_text(rng, 12)) for item_id in range(15)]
    base_index = LexicalIndex.build(create_df(spark, DOCS_DDL, []), index_dir).add(
        create_df(spark, DOCS_DDL, short_docs).coalesce(1)
    )

    with pytest.raises(Exception, match="unreadable text"):
        base_index.add(
            create_df(spark, DOCS_DDL, long_docs).withColumn(
                "text", raise_error("unreadable text").cast("string")
            )
        )
    with pytest.raises(ValueError, match="bigint"):
        base_index.add(create_df(spark, "doc_id string, text string", [("a", "w1")]))
    updated_index = base_index.add(create_df(spark, DOCS_DDL, long_docs).coalesce(1))
    with pytest.raises(FileExistsError):
        base_index.add(create_df(spark, DOCS_DDL, long_docs))
    with pytest.raises(FileExistsError):
        LexicalIndex.build(create_df(spark, DOCS_DDL, long_docs), index_dir)

    assert sorted(path.name for path in (tmp_path / "index").iterdir()) == [
        f"segment={n}" for n in range(3)
    ]
    assert collect_sorted_rows(
        updated_index.search(create_df(spark, QUERIES_DDL, queries), 5)
    ) == reference_search(short_docs + long_docs, queries, 5)
    assert collect_sorted_rows(
        base_index.search(create_df(spark, QUERIES_DDL, queries), 5)
    ) == reference_search(short_docs, queries, 5)


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_search_matches_brute_force_over_many_shards_and_query_blocks(
    spark, tmp_path, monkeypatch, small
):
    if not small:
        monkeypatch.setattr("fleetpulse.runtime.BROADCAST_NAMES", 0)
    rng = Random(2)
    texts = [
        *(generate_skewed_text(rng, 40) for _ in range(900)),
        *["w1 w7 Copy"] * 450,
        *EDGE_CASE_TEXTS,
        "Éa éa a_b",
    ]
    docs = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    docs += [
        docs[0],
        (None, "w1 w7 copy"),
        (None, "nameless"),
        (9000, "w2 " * 700_000 + "needle"),
    ]
    queries = list(
        enumerate(
            [
                *(generate_skewed_text(rng, 25) for _ in range(20)),
                *EDGE_CASE_TEXTS,
                docs[0][1],
                "COPY copy",
            ]
        )
    )
    queries += [
        (None, "needle nameless"),
        (70, "Éa"),
        (71, "unknown"),
        (72, " ".join(f"w{n}" for n in range(3000))),
    ]
    index_dir = str(tmp_path / "index")
    LexicalIndex.build(
        create_df(spark, DOCS_DDL, docs).repartition(2),
        index_dir,
        postings_per_shard=3000,
    )

    actual = LexicalIndex.load(spark, index_dir).search(
        create_df(spark, QUERIES_DDL, queries * 2), 7, queries_per_block=16
    )

    assert collect_sorted_rows(actual) == reference_search(docs, queries, 7)
    assert "WindowGroupLimit" in plan_of(actual)


def test_merges_query_texts_by_id_and_supports_string_ids(spark, tmp_path):
    docs = [("b", "red fox"), ("a", "red hen"), ("c", "blue")]
    index = LexicalIndex.build(
        create_df(spark, "url string, body string", docs),
        str(tmp_path / "index"),
        "url",
        "body",
    )
    actual = index.search(
        create_df(spark, "name string, text string", [("q", "red"), ("q", "blue red")]),
        id_col="name",
    )
    assert collect_sorted_rows(actual) == reference_search(
        docs, [("q", "red blue red")], 20
    )
    assert collect_sorted_rows(index.search(create_df(spark, QUERIES_DDL, []))) == []


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "?!")]])
def test_corpus_without_terms_returns_no_matches(spark, tmp_path, docs):
    index = LexicalIndex.build(
        create_df(spark, DOCS_DDL, docs), str(tmp_path / "index")
    )
    assert (
        collect_sorted_rows(
            index.search(create_df(spark, QUERIES_DDL, [(1, "anything")]))
        )
        == []
    )


def test_benchmark_matches_agrees_with_duckdb(spark, data_root):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_root}/sf0.01/{name}.parquet'"
            )
        expected = connection.sql(
            duckdb_statement("benchmark_matches")
        ).to_arrow_table()
    assert_tables_equal(benchmark_matches(spark, str(data_root / "sf0.01")), expected)
