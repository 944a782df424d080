"""Test the URL rules and the n-gram model. All URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from roadtally.llm import queries, urls
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import write_corpus_tables, generate_text, run_sql_spec

URL_RULE_CASES = {
    "HTTP://WWW.Example.ORG/es/Página?x=/en/": (
        "www.example.org",
        "/es/Página",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/17#a": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://com/de/a\nb://org/": ("com", "/de/a\nb://org/", "com/de/", "block"),
    "https://Éa.com/DE/": ("Éa.com", "/DE/", None, "allow"),
    "https://a.org?q=/": ("a.org", "", None, "allow"),
    "https://a.org:80/": ("a.org:80", "/", None, "allow"),
    "a.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_applies_and_untrained_model_defaults_to_allow(spark):
    untrained_model = urls.train_url_model(
        frame(spark, [("https://a.example/", None)], url="string", verdict="string")
    )
    rows = [(url, "extra", "extra") for url in [*URL_RULE_CASES, *URL_RULE_CASES]]
    pages_df = frame(spark, rows, url="string", host="string", verdict="string")
    classified_df = urls.classify_urls(pages_df, queries.URL_RULES, untrained_model)
    expected = [(url, *parts) for url, parts in URL_RULE_CASES.items()]
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected * 2
    )
    assert_rows(urls.classify_urls(pages_df.limit(0), [], untrained_model), [])


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [urls.Rule("block", "a.example"), urls.Rule("allow", "example", "/ab")]
    classified_df = urls.apply_rules(
        frame(spark, [("https://a.example/abc",)], url="string"), rules
    )
    assert_rows(classified_df.select("rule", "verdict"), [("a.example/", "block")])


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    def generate_labelled_url(n):
        rng = random.Random(n)
        is_spam_host = n % 6 == 0
        is_spam_path = n % 6 == 1
        host = rng.choice(
            ["casino", "jackpot"] if is_spam_host else ["library", "gazette", "museum"]
        )
        path_segment = rng.choice(
            ["buy-pills", "free-spins"]
            if is_spam_path
            else ["articles", "archive", "about"]
        )
        url = f"https://{generate_text(1, n)[:-1]}-{host}.example/{path_segment}/{n}"
        return url, "block" if is_spam_host or is_spam_path else "allow"

    model = urls.train_url_model(
        frame(
            spark,
            map(generate_labelled_url, range(600)),
            url="string",
            verdict="string",
        ),
        max_urls=300,
    )
    held_out_labels = dict(map(generate_labelled_url, range(1000, 1300)))
    long_url = "https://a.example/" + generate_text(30_000, "long")
    classified_df = urls.classify_urls(
        frame(spark, zip([*held_out_labels, long_url]), url="string"), [], model
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    rows = classified_df.collect()
    assert all(0 < row.block_probability < 1 for row in rows)
    assert sum(
        row.verdict == held_out_labels.get(row.url) for row in rows
    ) >= 0.97 * len(held_out_labels)


def test_query_matches_url_rules_sql_spec(spark, data_dir, tmp_path):
    base_pages = pq.read_table(f"{data_dir}/pages.parquet", columns=["page_id", "url"])
    edge_case_pages = pa.table(
        [range(-len(URL_RULE_CASES), 0), list(URL_RULE_CASES)], schema=base_pages.schema
    )
    corpus_dir = write_corpus_tables(
        tmp_path, pages=pa.concat_tables([base_pages, edge_case_pages])
    )
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert_rows(
        verdicts_df.select("page_id", "host", "path", "rule"),
        run_sql_spec(corpus_dir, "url_rules"),
    )
    model_blocked_df = verdicts_df.filter("rule IS NULL AND verdict != 'allow'")
    is_spam = "host RLIKE 'casino|bets|pills|adult|ads|spam'"
    assert_rows(
        model_blocked_df.selectExpr("verdict", is_spam).distinct(), [("block", True)]
    )
