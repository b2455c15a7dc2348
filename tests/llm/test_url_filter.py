"""Tests for the URL filter. All URLs and labels defined here are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetpulse.llm.queries import URL_RULES, classify_urls
from fleetpulse.llm.url_filter import (
    UrlModel,
    judge_urls,
    ngram_features,
    url_host,
    url_path,
)
from tests.llm.support import query_duckdb, create_df, write_table
from tests.support import plan_of, collect_sorted_rows

PAGES_DDL = "page_id long, url string"
LABELLED_URLS_DDL = "url string, blocked boolean"


def labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs, 10% of which are blocked because of a keyword in the host or path."""
    rng, rows = Random(seed), []
    for i in range(count):
        host, path = (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(2)
        )
        host, path = {0: (f"{host}-casino", path), 1: (host, f"pills/{path}")}.get(
            i % 20, (host, path)
        )
        rows.append((f"https://{host}.example.org/{path}", i % 20 < 2))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    edge_case_rows = [("https://unlabelled.example.org/", None), *labelled_urls(1, 5)]
    return UrlModel.train(
        create_df(spark, LABELLED_URLS_DDL, labelled_urls(1, 600) + edge_case_rows)
    )


def test_unseen_urls_are_classified_correctly(spark, model):
    unseen_rows = labelled_urls(2, 400)
    classified_df = judge_urls(
        create_df(
            spark, PAGES_DDL, [(n, url) for n, (url, _) in enumerate(unseen_rows)]
        ),
        model,
    )
    assert [
        verdict == "block"
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ] == [blocked for _, blocked in unseen_rows]


def test_weights_minimise_balanced_logistic_loss(spark, model):
    features = ngram_features(
        url_host(col("url")), url_path(col("url")), len(model.weights) - 1
    )
    gradient = 1e-4 * model.weights
    for blocked, buckets in collect_sorted_rows(
        create_df(spark, LABELLED_URLS_DDL, labelled_urls(1, 600)).select(
            "blocked", features
        )
    ):
        log_odds = (
            model.weights[buckets].sum() / len(buckets) ** 0.5 + model.weights[-1]
        )
        error = (1 / (1 + np.exp(-log_odds)) - blocked) / (120 if blocked else 1080)
        gradient[buckets] += error / len(buckets) ** 0.5
        gradient[-1] += error
    assert np.linalg.norm(gradient) < 1e-3


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = {
        "http://a.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "block"),
        "http://acom/": ("acom", "/", None, "block"),
        "https://EXAMPLE.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/1": (
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://É.net?/es/": ("É.net", "", None, "block"),
        "http://a.com/"
        + "é" * 200_000: ("a.com", "/" + "é" * 200_000, "com/", "allow"),
        **dict.fromkeys(["a.com/", "", None], ("", "", None, "block")),
    }
    pages = create_df(spark, PAGES_DDL, [(None, None), (None, None), *enumerate(cases)])
    classified_df = judge_urls(pages, UrlModel(np.append(np.zeros(16), 1.0)), URL_RULES)
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == [
        cases[None],
        cases[None],
        *cases.values(),
    ]


def test_classification_prunes_columns_and_avoids_python_udfs_and_shuffles(
    spark, model, data_root
):
    pages = spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet"))
    assert not re.search(
        "Python|Arrow|Exchange|html", plan_of(judge_urls(pages, model, URL_RULES))
    )


def test_empty_training_set_blocks_nothing(spark):
    model = UrlModel.train(create_df(spark, LABELLED_URLS_DDL, []))
    assert collect_sorted_rows(
        judge_urls(create_df(spark, PAGES_DDL, [(1, "http://a/")]), model)
    ) == [(1, "a", "/", None, "allow", 0.5)]
    assert judge_urls(create_df(spark, PAGES_DDL, []), model).isEmpty()


def test_classify_urls_agrees_with_reference_matcher_and_handles_unseen_hosts(
    spark, data_root, tmp_path
):
    blocked_urls = [
        "grand-casino.test/en/1",
        "mypoker.test/",
        "xxxclips.test/a",
        "a.test/cheap-viagra",
        "ads.test/banner",
    ]
    allowed_urls = [
        "news.test/en/1",
        "gardenblog.test/roses",
        "wiki.test/wiki/Tea",
        "a.test/docs/guide",
        "city.test/maps",
    ]
    source_rows = collect_sorted_rows(
        query_duckdb(data_root / "sf0.1", "pages", "SELECT page_id, url FROM pages")
    )
    unseen_rows = [
        (i, f"https://{url}") for i, url in enumerate(blocked_urls + allowed_urls, -10)
    ]

    classified_rows = collect_sorted_rows(
        classify_urls(
            spark, write_table(tmp_path, "pages", PAGES_DDL, unseen_rows + source_rows)
        )
    )

    assert [row[4] for row in classified_rows[:10]] == ["block"] * 5 + ["allow"] * 5
    for (page_id, url), (*actual, probability) in zip(
        source_rows, classified_rows[10:], strict=True
    ):
        host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        verdict = rule.verdict if rule else "block" if probability > 0.5 else "allow"
        assert actual == [page_id, host, path, rule and rule.host + rule.path, verdict]
