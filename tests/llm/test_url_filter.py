"""Test URL rules against plain Python and trust propagation against matrix algebra. Hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import assert_colliding_columns_preserved, add_colliding_columns
from vivabench.functions.sql import literal
from vivabench.llm.host_graph import (
    _GAP_AND_TEXT,
    extract_article,
    link_duplicate_articles,
    extract_host_links,
    propagate_trust,
)
from vivabench.llm.url_filter import UrlFilter, _MatchingRules, create_rule_table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
URLS_SCHEMA = "url STRING"
LINKS_SCHEMA = "source STRING, target STRING"
SEEDS_SCHEMA = "host STRING, trust DOUBLE, distrust DOUBLE"


def match_url_rule(url, rules):
    """Return the URL's host, path and highest-precedence matching rule (None if no rule matches)."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path

    def matches_url(rule):
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    def get_precedence(rule):
        return len(rule), rules[rule], len(rule.partition("/")[0])

    return host, path, max(filter(matches_url, rules), key=get_precedence, default=None)


def classify_by_scores(trust, distrust):
    return "block" if distrust >= max(0.25, 0.7 * (trust + distrust)) else "allow"


def compute_page_ranks(links, seeds, damping, steps):
    """Return (trust, distrust) per host, using a truncated Neumann series for the inverse of I - damping * P."""
    hosts = sorted({*seeds, *(host for link in links for host in link)})
    adjacency = np.array(
        [
            [(source, target) in links and source != target for target in hosts]
            for source in hosts
        ]
    )
    score_columns = []
    for score_index, matrix in enumerate([adjacency, adjacency.T]):
        transition = (
            damping * (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T
        )
        seed_scores = np.array(
            [seeds.get(host, (0, 0))[score_index] for host in hosts], float
        )
        score_columns.append(
            sum(
                np.linalg.matrix_power(transition, power) @ seed_scores
                for power in range(steps + 1)
            ).tolist()
        )
    return dict(zip(hosts, zip(*score_columns)))


def test_trust_propagation_through_hub_with_edge_case_links_and_seeds(
    spark, as_if_large
):
    rng = random.Random(0)
    links = [(f"h{rng.randrange(40)}", f"h{rng.randrange(40)}") for _ in range(50)]
    links += [
        *(("hub", f"h{n}") for n in range(30)),
        *((f"h{n}", "hub") for n in range(0, 40, 2)),
        ("far", "off"),
    ]
    seeds = {
        "h1": (1.0, 0.0),
        "h2": (0.25, 0.5),
        "h39": (0.0, 1.0),
        "alone": (1.0, 0.0),
    }
    edge_case_links = [*links[:9], (None, "h1"), ("h1", None), ("", "h2"), ("h1", "h1")]
    edge_case_seeds = [
        ("h1", 0.5, None),
        ("h3", -1.0, float("nan")),
        (None, 1.0, 1.0),
        ("", 1.0, 1.0),
    ]
    seeds_df = frame(
        spark,
        [*((host, *weights) for host, weights in seeds.items()), *edge_case_seeds],
        SEEDS_SCHEMA,
    )
    actual_df = propagate_trust(
        frame(spark, links + edge_case_links, LINKS_SCHEMA), seeds_df, 0.85, 7
    )
    expected = compute_page_ranks(set(links), seeds, 0.85, 7)
    assert_same_rows(
        actual_df, [(host, *scores) for host, scores in expected.items() if any(scores)]
    )


@pytest.mark.parametrize("max_carried_rules", [0, 32])
def test_rule_matching_on_edge_case_urls(spark, as_if_large, max_carried_rules):
    rules = {
        "net/": "block",
        "a.net/en/": "allow",
        "b.a.net/e": "block",
        "org": "allow",
        "é.com/'$": "block",
    }
    urls = """://  http://  http://net  http://net/  x://A.NET/en/1?q=/  http://a.net/EN/  http://xa.net/en/  a.net/en/
        http://b.a.net/en/  http://a.net?x/en/  http://a.net#/en/  http://a.net:80/  http://internet/  http://u@c.org
        http://É.com/'$  http://é.com/'$1  http://c.org/?to=http://a.net/  ?a://a.net/en/#x  http://.net/""".split()
    urls += [
        None,
        "",
        "http://a\n.net/\n",
        f"http://{'a.' * 100_000}net/{'x' * 1_000_000}",
        *["http://a.net/en/"] * 30,
    ]
    pages_df = add_colliding_columns(
        frame(spark, [(None, url, None) for url in urls], PAGES_SCHEMA).repartition(3)
    )
    pages_df = pages_df.selectExpr("*", "0 AS host", "0 AS Verdict", "'rules' AS rules")
    classify = UrlFilter(max_carried_rules=max_carried_rules).judge
    rows = (
        classify(
            pages_df, create_rule_table(spark, rules), frame(spark, [], LINKS_SCHEMA)
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted((row["url"] for row in rows), key=repr) == sorted(urls, key=repr)
    for row in rows:
        assert (row["host"], row["path"], row["rule"]) == match_url_rule(
            row["url"], rules
        )
        host_verdicts = [
            rules.get(other["rule"]) for other in rows if other["host"] == row["host"]
        ]
        ratios = [
            host_verdicts.count(verdict) / len(host_verdicts)
            for verdict in ("allow", "block")
        ]
        assert [row["trust"], row["distrust"]] == pytest.approx(ratios)
        assert (
            row["verdict"] == rules.get(row["rule"], classify_by_scores(*ratios))
            and row["rules"] == "rules"
        )
    assert_colliding_columns_preserved(rows)


def test_large_domain_rule_sets_are_not_inlined_in_host_rows(spark):
    rng = random.Random(0)

    def make_path():
        return "/" + "".join(rng.choices("ab/é😀", k=rng.randrange(1, 7)))

    rules = {
        f"big.org{make_path()}": rng.choice(["allow", "block"]) for _ in range(400)
    }
    rules |= {
        "org/": "allow",
        "org/aaaaaa": "block",
        "www.big.org/a": "allow",
        "small.org/b": "block",
    }
    urls = [
        f"http://{rng.choice(['big.org', 'www.big.org', 'small.org', 'other'])}{make_path()}"
        for _ in range(600)
    ]
    rules_df = create_rule_table(spark, rules).union(
        create_rule_table(spark, dict.fromkeys(list(rules)[:50], "allow"))
    )
    verdicts_df = UrlFilter().judge(
        frame(spark, zip(urls), URLS_SCHEMA), rules_df, frame(spark, [], LINKS_SCHEMA)
    )
    expected = [
        (url, rule := match_url_rule(url, rules)[2], rules.get(rule)) for url in urls
    ]
    assert_same_rows(
        verdicts_df.selectExpr("url", "rule", "IF(rule IS NULL, NULL, verdict)"),
        expected,
    )
    host_rules_df = _MatchingRules.find(
        verdicts_df.selectExpr("host", "path", "0 AS task"), rules_df, 32
    ).by_host
    assert_same_rows(
        host_rules_df.selectExpr("host", "size(rules)"),
        [("big.org", 2), ("www.big.org", 3), ("small.org", 3)],
    )


def test_hosts_without_rules_are_classified_by_link_graph(spark):
    links = [
        "farm spam",
        "feeder farm",
        "spam victim",
        "good news",
        "news spam",
        "mirror listed",
    ]
    links = frame(spark, map(str.split, links), LINKS_SCHEMA)
    pages_df = frame(
        spark,
        zip(
            f"x://{host}/"
            for host in "spam good farm feeder victim news mirror new".split()
        ),
        URLS_SCHEMA,
    )
    rules_df = create_rule_table(spark, {"spam/": "block", "good/": "allow"})
    seeds_df = frame(spark, [("listed", 0.0, 1.0)], SEEDS_SCHEMA)
    verdicts_df = UrlFilter(steps=3).judge(pages_df, rules_df, links, seeds_df)
    blocked_df = verdicts_df.where("verdict = 'block'").select("host", "distrust")
    assert_same_rows(
        blocked_df,
        [("spam", 1.0), ("farm", 0.85 / 2), ("feeder", 0.85**2 / 2), ("mirror", 0.85)],
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_extracts_host_links_only_from_followable_anchors(spark):
    html = """<A class=x HREF = 'HTTPS://One.example/a'> <a href=//two.example>x</a> <a href="//two.example?again">
        <a href="/own"> <a href="http://a.example/"> <a href="mailto:x@no.example"> <a data-href="//no.example">
        <a rel="ugc nofollow" href="//no.example"> <!-- <a href="//no.example"> --> <abbr href="//no.example">
        <script>"<a href='//no.example'>"</script> <a\nhref="http://three.example#x"> <!-- <a href="//no.example">"""
    rows = [
        (1, "http://a.example/", html + "<a " * 300_000),
        (2, None, html),
        (3, "http://b.example/", None),
    ]
    expected = [("a.example", f"{name}.example") for name in ("one", "two", "three")]
    assert_same_rows(extract_host_links(frame(spark, rows * 2, PAGES_SCHEMA)), expected)


def test_duplicate_article_links_to_original_host(spark, as_if_large):
    text = "a made-up story " * 20
    pages_by_host = {
        "first": (1, f"<nav>own</nav><article>{text}</article>own"),
        "tied": (1, f"<main id=x><p>{text.replace(' ', '\n')}"),
        "no-id": (None, f"<ARTICLE><b>{text}</b></ARTICLE>"),
        "other": (0, f"<article>{text}!</article>"),
        "": (0, f"<article>{text}</article>"),
        **{f"stub{n}": (n, "<article>Not found</article>") for n in range(2)},
    }
    rows = [
        (page_id, f"http://{host}/", html)
        for host, (page_id, html) in pages_by_host.items()
    ]
    links_df = link_duplicate_articles(frame(spark, [*rows, *rows, (9,)], PAGES_SCHEMA))
    assert_same_rows(links_df, [("tied", "first"), ("no-id", "first")])


@pytest.mark.parametrize("least, copied", [(0, [0, 199, 200, 201]), (200, [200, 201])])
def test_min_article_length_is_measured_in_characters(spark, least, copied):
    html_by_length = {
        None: None,
        **{n: f"<main>{'😀 ' * n}" for n in (0, 199, 200, 201)},
    }
    rows = [
        (1, f"http://{host}{n}/", html)
        for n, html in html_by_length.items()
        for host in "abb"
    ]
    assert_same_rows(
        link_duplicate_articles(frame(spark, rows, PAGES_SCHEMA), least),
        [(f"b{n}", f"a{n}") for n in copied],
    )


def test_article_extraction_matches_reference_on_malformed_html(spark):
    # The malformed markup is synthetic test data.
    fragments = "<article> </article> </ARTICLE <Main> </main> </mainly> <mainly> <article <p> </p> < > </ / a $1 \\ é 😀"
    fragments, rng = [
        *fragments.split(),
        "<main\nid=x>",
        *" \t\n\v\f\r\0\x1c\x85\xa0\u2028",
    ], random.Random(0)
    html_pages = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)
    ]
    html_pages += [
        None,
        "",
        *(
            f"<article>{fragment * 200_000}"
            for fragment in ("<", "<b>", "<b ", " \n", "a ", "é<i>\n")
        ),
    ]
    article_pattern = literal(r"(?is)<(article|main)\b[^<>]*+>(.*?)(?:</\1|\z)")
    strip_pattern = literal(r"<[^<>]*+>|\s++")
    reference_expr = f"regexp_replace(regexp_extract(html, {article_pattern}, 2), {strip_pattern}, '')"
    texts = frame(spark, zip(html_pages), "html STRING").selectExpr(
        f"{reference_expr} AS plain", f"{extract_article('html')} AS found"
    )
    texts = texts.toArrow().to_pydict()
    assert texts["found"] == texts["plain"] and len(set(texts["plain"])) > 1000


def test_article_regex_matches_per_paragraph_not_per_word(spark):
    paragraphs_df = frame(
        spark, [(f"<p>{'a made-up story ' * 100}</p>\n" * 3,)], "html STRING"
    )
    assert_same_rows(
        paragraphs_df.selectExpr(f"regexp_count(html, {_GAP_AND_TEXT})"), [(4,)]
    )
    assert _GAP_AND_TEXT in extract_article("html") and "*?" not in extract_article(
        "html"
    )


def test_handles_empty_tables_and_rejects_invalid_verdict(spark):
    empty_df = frame(spark, [], PAGES_SCHEMA)
    page_df = frame(spark, [(1, "http://a/", "")], PAGES_SCHEMA)
    links_df = extract_host_links(empty_df).union(link_duplicate_articles(empty_df))
    assert (
        UrlFilter().judge(empty_df, create_rule_table(spark, {}), links_df).collect()
        == []
    )
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        UrlFilter().judge(page_df, create_rule_table(spark, {"a/": "maybe"}), links_df)
