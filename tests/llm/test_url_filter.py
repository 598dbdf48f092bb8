from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from counterfoil.llm import jobs
from counterfoil.llm.url_filter import apply_url_rules, build_rule_table
from counterfoil.llm.urls import extract_alias_links, resolve_url
from counterfoil.plans.catalog import load_equivalent_sql
from tests.llm.texts import (
    to_multiset,
    run_corpus_sql,
    read_sample_rows,
    with_conflicting_columns,
)

# All URLs are synthetic.
URL_RULE_CASES = {
    "https://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://com/de/x://y.org/": ("com", "/de/x://y.org/", "com/de/", "block"),
    "http://Ä.com/fr/\n": ("Ä.com", "/fr/\n", "com/fr/", "allow"),
    f"http://{'a.' * 5000}com/de/": (f"{'a.' * 5000}com", "/de/", "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_wins_and_result_matches_sql(spark, corpus, sample_dir):
    edge_case_pages = [(None, url, None) for url in URL_RULE_CASES] * 2
    corpus_dir = corpus(
        pages=read_sample_rows(sample_dir("sf0.01"), "pages", "page_id", "url", "html")
        + edge_case_pages
    )
    verdicts_df = jobs.url_verdicts(spark, corpus_dir)
    row_counts = to_multiset(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert all(
        row_counts[(None, *expected)] >= 2 for expected in URL_RULE_CASES.values()
    )
    assert to_multiset(verdicts_df) == to_multiset(
        run_corpus_sql(corpus_dir, load_equivalent_sql(jobs.url_verdicts))
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_block_propagates_to_aliases_unless_allowlisted(spark, corpus):
    pages = [
        (1, "http://a.net/1", '<link href="https://x.com/de/gone" rel="canonical">'),
        (
            2,
            "http://a.net/dir/2",
            "<META HTTP-EQUIV=refresh CONTENT='0; URL=../1#top'>",
        ),
        (3, "https://A.net/1#part", None),
        (4, "http://b.org/4", "<link rel=canonical href=//a.net/1>"),
        (
            5,
            "http://a.net/5",
            '<!-- <link rel="canonical" href="/1"> --><link rel="stylesheet" href="/1">',
        ),
        (6, "http://a.net/6", '<link rel="canonical" href="/5">'),
        (7, None, '<link rel="canonical" href="http://a.net/1">'),
    ]
    verdicts_df = jobs.url_verdicts(spark, corpus(pages=pages))
    blocked = [(page_id, "block", "com/de/") for page_id in (1, 2, 3)]
    allowed = [(page_id, "allow", None) for page_id in (4, 5, 6, 7)]
    assert to_multiset(
        verdicts_df.select("page_id", "verdict", "inherited_rule")
    ) == to_multiset(blocked + allowed)


def test_block_propagates_through_long_chains_cycles_and_hubs(spark):
    chain_edges = [
        (f"http://n.net/{step}", f"/{(step + 1) % 40}") for step in range(40)
    ]
    hub_edges = [(f"http://h.net/{spoke}", "http://n.net/0") for spoke in range(100)]
    other_edges = [
        ("http://n.net/20", "http://bad.net/"),
        ("http://free.net/", "http://tie.net/"),
        (None, None),
    ]
    aliases_df = spark.createDataFrame(
        chain_edges + hub_edges + other_edges, "url string, target string"
    )
    pages_df = with_conflicting_columns(
        aliases_df.select("url"), "verdict", "address", "action"
    )
    verdicts = apply_url_rules(
        pages_df,
        build_rule_table(spark, ["tie.net/"], ["bad.net/", "tie.net/"]),
        aliases_df,
    ).collect()
    assert {row.url for row in verdicts if row.verdict != "block"} == {
        "http://free.net/",
        None,
    }
    assert [(row.address, row["a.b c"]) for row in verdicts] == [("mine", "mine")] * 143


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.net/b/c/d?q"
    links = [
        "g",
        "./g/",
        "../g?x=/../y",
        "../../../g",
        "/g/./h/..",
        "?y",
        "//b.net/g",
        "http://c.net/",
        ".",
        "..",
        "",
    ]
    resolved_df = spark.createDataFrame(links, "string").select(
        resolve_url(lit(base_url), col("value"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(base_url, link) for link in links
    ]


def test_alias_extraction_ignores_scripts_and_does_not_truncate_long_pages(spark):
    script = "<script>'<link rel=canonical href=/no>'</script>"
    html = f"{script}{'<link <p>x' * 50_000}<link rel='canonical' href='/?a&amp;b'>"
    assert spark.range(1).select(extract_alias_links(lit(html))).first()[0] == ["/?a&b"]


def test_handles_empty_corpus_and_empty_rules(spark, corpus):
    assert jobs.url_verdicts(spark, corpus()).collect() == []
    assert (
        jobs.url_verdicts(spark, corpus(pages=[(1, "http://a.com/de/")]), "", "")
        .first()
        .verdict
        == "allow"
    )
