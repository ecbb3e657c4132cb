"""All hosts and pages in these tests are synthetic."""

import random
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat

from tablekeeper.llm.queries import URL_RULES
from tablekeeper.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    extract_declared_targets,
    apply_url_rules,
    resolve_url,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns
from tests.llm.test_simhash import find_connected_components

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
RULE_SCHEMA = pa.schema(
    {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
)
REDIRECT_SCHEMA = pa.schema({"source": pa.string(), "target": pa.string()})


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    cases = [
        ("http://a.NET/x", "a.net", "/x", "net/", BLOCK),
        ("http://a.NET/x", "a.net", "/x", "net/", BLOCK),
        (
            "https://w.example.net/en/1?q=/de/#f",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("https://badexample.com/de/", "badexample.com", "/de/", None, ALLOW),
        (
            "ftp://example.com/de/?u=http://x.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("http://org/fr/", "org", "/fr/", "org/fr/", ALLOW),
        ("http://É.net?x", "É.net", "", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        ("a.net/x", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = table(spark, [(None, url, None) for url, *_ in cases], PAGE_SCHEMA)
    pages_df = with_clashing_columns(
        pages_df, ["host", "path", "rule", "address", "ruling", "targets"]
    )
    result_df = apply_url_rules(pages_df, URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(result_df, [case[1:] for case in cases])


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, as_if_large):
    rules = [
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "good.test"),
        Rule(BLOCK, "tie.test"),
        Rule(ALLOW, "tie.test"),
    ]
    chain_pages = [
        (i, f"http://chain.test/{i}", make_canonical_html(i + 1)) for i in range(40)
    ]
    spoke_pages = [
        (100 + i, f"http://spoke.test/{i}", make_canonical_html("//hub.test"))
        for i in range(60)
    ]
    edge_case_pages = [
        (200, "http://mixed.test/", make_canonical_html("http://bad.test/2")),
        (
            201,
            "http://good.test/",
            "x" * 2_000_000
            + make_canonical_html("https://MIXED.test:443/?utm_source=a#top"),
        ),
        (202, "http://bad.test/2", ""),
        (
            203,
            "http://alone.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} -->",
        ),
        (204, "http://tie.test/", None),
        (205, None, make_canonical_html("http://bad.test/")),
        (206, "http://chain.test/3?page=2", None),
    ]
    redirects = [
        ("http://chain.test/40", "http://bad.test/"),
        ("http://bad.test/1", "http://hub.test/"),
        (None, None),
    ]
    result_df = apply_url_rules(
        table(spark, chain_pages + spoke_pages + edge_case_pages, PAGE_SCHEMA),
        rules,
        table(spark, redirects, REDIRECT_SCHEMA),
    )
    assert_same_rows(
        result_df.select("page_id", "verdict", "inherited_rule", "alias_class"),
        [(page[0], BLOCK, "bad.test/", "bad.test/") for page in chain_pages]
        + [(page[0], BLOCK, "bad.test/", "bad.test/1") for page in spoke_pages]
        + [
            (200, ALLOW, "good.test/", "bad.test/2"),
            (201, ALLOW, None, "bad.test/2"),
            (202, BLOCK, None, "bad.test/2"),
        ]
        + [
            (203, ALLOW, None, "alone.test/"),
            (204, ALLOW, None, "tie.test/"),
            (205, ALLOW, None, None),
        ]
        + [(206, ALLOW, None, "chain.test/3?page=2")],
    )


def test_extracts_targets_across_html_syntax_variants(spark):
    cases = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=Canonical>": ["/a?x=1&y=2"],
        '<link\nrel="alternate canonical" data-href="no" href="b"/>': ["b"],
        """<meta content="0; URL='c'" http-equiv="Refresh">""": ["c"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="d">': [],
        f"<script>write('{make_canonical_html('e')}')</script>{make_canonical_html('f')}": [
            "f"
        ],
    }
    pages_df = table(spark, [(1, "", html) for html in cases], PAGE_SCHEMA)
    assert (
        dict(pages_df.select("html", extract_declared_targets(col("html"))).collect())
        == cases
    )


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.test/b/c/d?q", "https://a.test", "http://a.test/b/"]
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.test/x",
        "?y",
        "g?y#s",
        "..",
        "../g",
        "../../../g",
        "http://z.test/",
    ]
    links = [(base, reference) for base in bases for reference in references]
    result_df = table(spark, links, REDIRECT_SCHEMA).select(
        "*", resolve_url(col("source"), col("target"))
    )
    assert_same_rows(result_df, [(*link, urljoin(*link)) for link in links])


def test_empty_rule_list_allows_all_urls(spark):
    assert (
        apply_url_rules(table(spark, [(1, "http://a.net/", None)], PAGE_SCHEMA), [])
        .first()
        .verdict
        == ALLOW
    )


@pytest.mark.parametrize(
    "parts",
    [("deny", "a"), (BLOCK, "A"), (BLOCK, ""), (BLOCK, "a/b"), (BLOCK, "a", "b")],
)
def test_rejects_malformed_rules(parts):
    with pytest.raises(ValueError):
        Rule(*parts)


def test_verdicts_match_connected_components_reference_on_random_links(spark):
    rng = random.Random(0)
    verdict_by_host = {"bad.test": BLOCK, "good.test": ALLOW}
    hosts = rng.choices(["bad.test", "good.test", "plain.test"], [4, 1, 20], k=400)
    direct_verdicts = {
        f"{host}/{i}": verdict_by_host.get(host) for i, host in enumerate(hosts)
    }
    crawled_urls = list(direct_verdicts)[:300]
    canonical_targets = {
        url: rng.choice(list(direct_verdicts)) for url in rng.sample(crawled_urls, 110)
    }
    redirects = [tuple(rng.sample(list(direct_verdicts), 2)) for _ in range(110)]
    aliases = find_connected_components(
        direct_verdicts, [*canonical_targets.items(), *redirects]
    )

    def get_expected_verdict(url):
        alias_verdicts = {direct_verdicts[alias] for alias in aliases[url]}
        return direct_verdicts[url] or (
            BLOCK if BLOCK in alias_verdicts and ALLOW not in alias_verdicts else ALLOW
        )

    pages = [
        (
            0,
            f"http://{url}",
            make_canonical_html(f"//{canonical_targets.get(url, url)}"),
        )
        for url in crawled_urls
    ]
    redirects_df = table(
        spark,
        [(f"https://{source}", f"http://{target}") for source, target in redirects],
        REDIRECT_SCHEMA,
    )
    result_df = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA),
        [Rule(verdict, host) for host, verdict in verdict_by_host.items()],
        redirects_df,
    )
    expected = [
        (url, get_expected_verdict(url), min(aliases[url])) for url in crawled_urls
    ]
    assert_same_rows(
        result_df.select(concat("host", "path"), "verdict", "alias_class"), expected
    )
    assert (
        sum(
            verdict == BLOCK and not direct_verdicts[url]
            for url, verdict, _ in expected
        )
        > 20
    )


def test_rule_table_and_rule_list_give_same_results(spark, as_if_large):
    rng = random.Random(1)

    def generate_host(min_labels):
        return ".".join([*rng.choices("abcdé", k=rng.randint(min_labels, 3)), "test"])

    def generate_path(max_segments):
        return "".join(
            f"/{segment}"
            for segment in rng.choices(
                ["x", "xy", "é", ""], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (rng.choice([ALLOW, BLOCK, BLOCK]), generate_host(1), generate_path(2))
        for _ in range(40)
    ]
    rules += [
        (BLOCK, "tie.test", "/"),
        (ALLOW, "tie.test", "/"),
        (BLOCK, "test", "/é/"),
        *rules[:5],
    ]
    urls = (
        [f"http://{generate_host(0)}{generate_path(3)}" for _ in range(200)]
        + ["http://tie.test/"] * 100
        + [None, "", "test/é/"]
    )
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (-1, "http://z/", make_canonical_html("//w.gone/"))
    ]
    pages = table(spark, pages, PAGE_SCHEMA)
    expected = apply_url_rules(
        pages, [Rule(*rule) for rule in rules] + [Rule(BLOCK, "gone")]
    ).collect()
    rules_df = with_clashing_columns(
        table(spark, [*rules, (BLOCK, "gone", None)], RULE_SCHEMA),
        ["rule", "allows", "ending"],
    )
    assert_same_rows(apply_url_rules(pages, rules_df), expected)
    assert len({row.rule for row in expected}) > 10 and "gone/" in {
        row.inherited_rule for row in expected
    }


def test_empty_rule_table_allows_all_urls_and_malformed_table_is_rejected(spark):
    pages_df = table(spark, [(1, "http://a.net/", None)], PAGE_SCHEMA)
    assert (
        apply_url_rules(pages_df, table(spark, [], RULE_SCHEMA)).first().verdict
        == ALLOW
    )
    for rule in [
        (None, "a", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "A", "/"),
        (BLOCK, "a/b", "/"),
        (BLOCK, "a", "b"),
    ]:
        with pytest.raises(ValueError, match="not a rule"):
            apply_url_rules(pages_df, table(spark, [rule], RULE_SCHEMA))
