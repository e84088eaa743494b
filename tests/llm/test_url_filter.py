"""URL rules and path templates. All addresses are made up for the tests."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import words
from tests.support import assert_rows, collect_by_key, run_sql
from veilframe.llm import jobs
from veilframe.llm.url_filter import is_junk_page, classify_urls
from veilframe.runtime import create_local_table


def test_job_rule_verdicts_match_sql(spark, small):
    rule_exprs = ["page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"]
    assert_rows(
        jobs.url_verdicts(spark, small).selectExpr(*rule_exprs),
        run_sql(small, jobs.load_sql_statement("url_rules"))[1],
    )


def test_templates_generalize_merge_and_block_spam(spark):
    pages = []
    for i, slug in enumerate(words(40, "slugs")):
        pages += [
            (f"http://a.test/{section}/{slug}", i == 0) for section in ("news", "blog")
        ]
        pages += [
            (f"http://a.test/tag/{slug}", True),
            (f"http://b.test/tag/{slug}", False),
        ]
        pages += [
            (f"http://c.test/item/{i}.html", False),
            (f"http://c.test/item/{i:016x}", True),
        ]
    pages += [("http://d.test/only", True)]
    unlabelled = {
        "http://a.test/tag/unseen": ("/tag/*", "block"),
        "http://a.test/blog/unseen": ("/blog/*", "allow"),
        "http://b.test/tag/unseen": ("/*/*", "allow"),
        "http://b.test/shop/unseen": ("/*/*", "allow"),
        "http://c.test/item/777.html": ("/*/{n}.html", "allow"),
        "http://c.test/item/0123456789abcdef": ("/*/{id}", "block"),
        "http://d.test/next": ("/*", "allow"),
    }
    pages_df = create_local_table(
        spark, pages + [(url, None) for url in unlabelled], "url string, spam boolean"
    )
    rows_by_url = collect_by_key(
        classify_urls(pages_df, F.col("spam"), id_col="url"), "page_id"
    )
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict) for url in unlabelled
    } == unlabelled


def bernoulli_log_likelihood(labels):
    return sum(
        count * math.log(count / len(labels))
        for count in (sum(labels), len(labels) - sum(labels))
        if count
    )


def reference_templates(pages, template=""):
    """Yield (page_id, template) for one host's pages, given as (page_id, remaining segments, label) tuples."""
    children = defaultdict(list)
    for page_id, segments, label in pages:
        if not segments:
            yield page_id, template
            continue
        segment_labels, sibling_labels = (
            [
                is_spam
                for _, path, is_spam in pages
                if path and (path[0] == segments[0]) == same and is_spam is not None
            ]
            for same in (True, False)
        )
        is_significant = (
            len(segment_labels) >= 3
            and 2
            * (
                bernoulli_log_likelihood(segment_labels)
                + bernoulli_log_likelihood(sibling_labels)
                - bernoulli_log_likelihood(segment_labels + sibling_labels)
            )
            > 10.83
        )
        children[segments[0] if is_significant else "*"].append(
            (page_id, segments[1:], label)
        )
    for segment, child_pages in children.items():
        yield from reference_templates(child_pages, f"{template}/{segment}")


def test_templates_match_recursive_reference_at_any_depth(spark):
    rng, pages = random.Random(1), []
    for page_id in range(600):
        path = rng.choices("xyz", k=rng.choice([1, 3, 9, 9, 10]))
        is_spam = path[:1] == ["x"] and path[2:3] != ["y"] or path[8:9] == ["z"]
        pages.append(
            (
                page_id,
                path,
                None if page_id % 7 == 0 else is_spam != (rng.random() < 0.03),
            )
        )
    rows = [
        (page_id, f"http://{'ab'[page_id % 2]}.test/{'/'.join(path)}", label)
        for page_id, path, label in pages
    ]
    result_df = classify_urls(
        create_local_table(spark, rows, "page_id long, url string, spam boolean"),
        F.col("spam"),
    )
    assert_rows(
        result_df.select("page_id", "template"),
        [*reference_templates(pages[::2]), *reference_templates(pages[1::2])],
    )
    assert_rows(
        result_df.filter("template = '/y/*/*/*/*/*/*/*/z'")
        .select("verdict")
        .distinct(),
        [("block",)],
    )


def test_edge_case_rows_and_longest_rule_match(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/x?y=/z#w",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://É.org?next=http://com/de/", "É.org", "", None, "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("http://x.net" + "/a" * 20_000, "x.net", "/a" * 20_000, None, "allow"),
    ] * 2
    rows = [(None, url, None, "clash", "clash") for url, *_ in cases]
    pages_df = create_local_table(
        spark,
        rows,
        "page_id long, url string, html string, host string, verdict string",
    )
    result_df = classify_urls(
        pages_df, is_junk_page(F.col("html")), jobs.URL_RULES
    ).drop("template", "purity")
    assert_rows(result_df, [(None, *expected) for _, *expected in cases])
    assert classify_urls(pages_df.limit(0), F.lit(None)).collect() == []


def test_detects_junk_pages_from_visible_text(spark):
    cases = {
        "<script>1+2;3*4</script><p>Words.</p>": False,
        "<p>a%%% b&amp;&amp;</p>": True,
        "": True,
        None: None,
    }
    pages_df = create_local_table(spark, [(html,) for html in cases], "html string")
    assert_rows(pages_df.select("html", is_junk_page(F.col("html"))), cases.items())
