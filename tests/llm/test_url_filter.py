"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from cityshade.llm import jobs
from cityshade.llm.url_filter import Rule, apply_rules, filter_urls, fit_url_model
from tests.llm import corpus

SCHEMA = "page_id bigint, url string"
RULES = [Rule("allow", "good.test"), Rule("block", "bad.test")]
TOPICS = {
    True: ["science", "history", "garden", "recipes"],
    False: ["jackpot-777", "free-$$$", "xx-clickz", "win_big"],
}


def random_url(rng, accepted, domain):
    return f"https://{rng.choice(TOPICS[accepted])}.{domain}/{rng.choice(TOPICS[accepted])}/{rng.randrange(10**4)}"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, None),
        "http://example.com/de/\nx://org/fr/": (
            "example.com",
            "/de/\nx://org/fr/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://É.org:80/fr/": ("É.org:80", "/fr/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = apply_rules(
        spark.createDataFrame(list(enumerate(expected)), SCHEMA), jobs.URL_RULES
    )
    assert {row.url: tuple(row)[2:] for row in result.collect()} == expected


def test_model_classifies_unseen_hosts_without_python_udfs(
    spark, as_if_large, written_plans
):
    rng = random.Random(0)
    urls = [random_url(rng, i % 2 == 0, "unknown.test") for i in range(200)]
    urls += [
        random_url(rng, accepted, "good.test" if accepted else "bad.test")
        for accepted in [True, False] * 300
    ]
    urls += [
        random_url(rng, False, "good.test"),
        "",
        "http://x.test/" + "é" * 100_000,
        *[None] * 400,
    ]
    pages = corpus.with_colliding_columns(
        spark.createDataFrame([*enumerate(urls), (None, urls[0]), (0, urls[0])], SCHEMA)
    )
    result = filter_urls(pages, RULES).collect()
    verdicts = {row.page_id: row.verdict for row in result}
    assert len(result) == len(urls) + 2 and all(0 <= row.p_allow <= 1 for row in result)
    assert [verdicts[page_id] for page_id in range(200)] == ["allow", "block"] * 100
    assert (
        verdicts[800] == verdicts[None] == "allow"
        and len({row.p_allow for row in result if not row.url}) == 1
    )
    corpus.assert_colliding_columns_preserved(result)
    assert not re.search("EvalPython|InArrow|Pandas", "".join(written_plans))


def test_scores_match_smoothed_likelihood_ratio(spark):
    rng = random.Random(1)
    examples = [
        (random_url(rng, accepted, "site.test"), accepted)
        for accepted in [True, False] * 40
    ]
    model = fit_url_model(
        spark.createDataFrame(examples, "url string, accepted boolean"),
        order=2,
        max_grams=150,
    )
    ngrams = model.grams.collect()
    training = spark.createDataFrame(sorted(set(examples)), ["url", "accepted"]).where(
        "pmod(xxhash64(url), 5) != 0"
    )
    texts = [f"\n\n{row.url}\n" for row in training.collect()]
    ngram_counts = Counter(
        text[i - length : i + 1]
        for text in texts
        for i in range(2, len(text))
        for length in range(3)
    )
    expected = sorted(
        (ngram, count) for ngram, count in ngram_counts.items() if count >= 2
    )
    assert len(ngrams) == len(expected) > 150
    assert (
        sorted((row.gram, row.in_accepted + row.in_rejected) for row in ngrams)
        == expected
    )

    def log_likelihood(url, count_col):
        counts = {row.gram: row[count_col] for row in ngrams}
        totals = Counter()
        padded = f"\n\n{url}\n"
        log_prob = 0
        for ngram, count in counts.items():
            totals[ngram[:-1]] += count
        for i in range(2, len(padded)):
            prob = 1 / 256
            for context in (padded[i - length : i] for length in range(3)):
                prob = (counts.get(context + padded[i], 0) + 4 * prob) / (
                    totals[context] + 4
                )
            log_prob += math.log(prob)
        return log_prob / (len(url) + 1)

    pages = spark.createDataFrame(
        list(enumerate(["", "https://garden.other.test/win_big", "😀"])), SCHEMA
    )
    for row in filter_urls(
        pages, [], replace(model, slope=1.0, intercept=0.0)
    ).collect():
        score = log_likelihood(row.url, "in_accepted") - log_likelihood(
            row.url, "in_rejected"
        )
        assert row.p_allow == pytest.approx(1 / (1 + math.exp(-score)))


def test_broadcast_limit_does_not_affect_probabilities(spark, as_if_large):
    rng = random.Random(2)
    urls = [
        random_url(rng, accepted, "good.test" if accepted else "bad.test")
        for accepted in [True, False] * 60
    ]
    urls += [
        random_url(rng, accepted, "unknown.test") for accepted in [True, False] * 10
    ] + [None, "😀"]
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    examples = apply_rules(pages, RULES).selectExpr(
        "url", "verdict = 'allow' AS accepted"
    )

    def predict_probabilities(model):
        return {
            row.page_id: row.p_allow
            for row in filter_urls(pages, RULES, model).collect()
        }

    capped_model = fit_url_model(examples, max_grams=20)
    default_model = fit_url_model(examples)
    assert predict_probabilities(capped_model) == pytest.approx(
        predict_probabilities(default_model), rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    "urls", [[], ["http://other.test/", *(f"http://bad.test/{i}" for i in range(20))]]
)
def test_only_rules_block_urls_when_a_class_is_missing(spark, urls):
    result = filter_urls(
        spark.createDataFrame(list(enumerate(urls)), SCHEMA), RULES
    ).orderBy("page_id")
    assert [row.verdict for row in result.collect()] == [
        "block" if "bad" in url else "allow" for url in urls
    ]
