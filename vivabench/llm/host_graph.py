"""Build the host graph of a crawl and propagate trust and distrust over it. No Python runs on executors.

Trust propagates along links, since good hosts rarely link to bad ones (Gyöngyi, Garcia-Molina and Pedersen, "Combating
Web Spam with TrustRank", 2004). For the same reason, distrust propagates in reverse (Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank", 2006). Both are personalised PageRanks, and each iteration updates them together.
"""

import string

from pyspark.sql import DataFrame

from vivabench.functions.sql import with_pushdown_barrier, literal
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import HotKeys, salted_join
from vivabench.storage import (
    IterationCheckpoints,
    materialize,
    materialize_with_metrics,
)

MIN_ARTICLE_CHARACTERS = 200

_HOST_AND_PATH = literal("://([^/?#]*+)([^?#]*+)")

# Also match comments, scripts and styles so that links inside them are skipped.
_LINK_TAG = literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^<>]*+))"
)
_LINKED_HOST = literal(r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]++)""")
_NOFOLLOW_REL = literal(
    r"""(?i)\srel\s*+=\s*+["']?[\w\s]*\b(?:nofollow|sponsored|ugc)\b"""
)

# Both patterns consume whole runs of text. Java scans a greedy character class far faster than a lazy or possessive one.
_ARTICLE = literal(r"(?i)<(article|main)\b[^<>]*+>((?:[^<]+|<(?!/\1))*+)")
_GAP_AND_TEXT = literal(r"(?:<[^<>]*+>|\s)++([^<\t\n\x0B\f\r]*)")

_STEPS_PER_CHECKPOINT = 5


def lowercase_host(host: str) -> str:
    """Return SQL that lowercases the ASCII letters of a host and leaves other characters unchanged."""
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_host(url: str) -> str:
    """Return SQL for the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return lowercase_host(f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, 1)")


def extract_path(url: str) -> str:
    """Return SQL for the URL path, without the query string or fragment; empty if there is no host."""
    return f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, 2)"


def extract_article(html: str) -> str:
    """Return SQL for the text of the first ``article`` or ``main`` element, without tags or whitespace; empty if none."""
    # Strip spaces with ``replace``, since handling them in the regex would cost one match per word.
    return f"replace(regexp_replace(regexp_extract({html}, {_ARTICLE}, 2), {_GAP_AND_TEXT}, '$1'), ' ', '')"


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host (``source``, ``target``) links from the ``url`` and ``html`` columns.

    Links marked nofollow, sponsored or ugc are ignored, as are rows with a null in either column.
    """
    tags = f"filter(regexp_extract_all(html, {_LINK_TAG}, 2), tag -> contains(tag, '//') AND tag NOT RLIKE {_NOFOLLOW_REL})"
    target = lowercase_host(f"regexp_extract(tag, {_LINKED_HOST})")
    targets = f"explode(array_distinct(transform({tags}, tag -> {target}))) AS target"
    return _distinct_cross_host_links(
        pages.filter("contains(html, '//')").selectExpr(
            f"{extract_host('url')} AS source", targets
        )
    )


def link_duplicate_articles(
    pages: DataFrame, min_characters: int = MIN_ARTICLE_CHARACTERS
) -> DataFrame:
    """Link each host that republishes an article to the host whose copy has the smallest ``page_id``.

    This detects mirrors of a blocked site, which rarely link to it directly. An article is the text of the first
    ``article`` or ``main`` element, without tags or whitespace. Null ids sort last, and ties are broken by host.
    """
    article_expr = extract_article("html")
    articles = pages.selectExpr(
        "page_id",
        f"{extract_host('url')} AS source",
        f"{with_pushdown_barrier(article_expr)} AS article",
    )
    articles = articles.filter(
        f"source <> '' AND length(left(article, {min_characters})) >= {min_characters}"
    )
    digests = materialize(
        articles.selectExpr("page_id", "source", "xxhash64(article) AS digest")
    )
    originals = summarize(
        digests,
        ["digest"],
        target="min(struct(page_id IS NULL, page_id, source)).source",
    )
    return _distinct_cross_host_links(
        salted_join(
            digests.drop("page_id").distinct(),
            originals,
            ["digest"],
            spread_by=["source"],
        )
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Return materialized ``trust`` and ``distrust`` scores for every seed and every ``host`` within ``steps`` hops.

    A host's scores are its seed weights plus incoming contributions. It splits ``damping`` times its trust evenly over
    its outgoing links, and likewise its distrust over its incoming links. Scores are PageRanks in units of one full
    seed, so they stay comparable regardless of the number of seeds and hosts.

    Links are deduplicated, and self-links and links with a null or empty endpoint are dropped. Duplicate seeds use
    their highest weights, and null or negative weights are treated as 0.
    """
    weight_exprs = {
        name: f"greatest(max(nanvl(DOUBLE({name}), 0)), 0)"
        for name in ("trust", "distrust")
    }
    scores = seeds = materialize(
        summarize(seeds.filter("host <> ''"), ["host"], **weight_exprs)
    )
    links, metrics = materialize_with_metrics(
        _distinct_cross_host_links(links), links="1"
    )
    if not metrics["links"]:
        return scores

    edges = _arcs(links, damping)
    checkpoints = IterationCheckpoints()
    # Salt high-degree hosts to spread their edges across tasks, replicating their score row for each salt.
    hot_keys = HotKeys.find(edges, ["host"])
    join_keys = ["host", "salt"] if hot_keys else ["host"]
    edges = edges.selectExpr("*", f"{hot_keys.salt(['receiver'])} AS salt")
    for step in range(1, steps + 1):
        senders = (
            scores.selectExpr(
                "*", f"explode(sequence(0, {hot_keys.pieces} - 1)) AS salt"
            )
            if hot_keys
            else scores
        )
        contributions = edges.join(senders, join_keys).selectExpr(
            "receiver", "trust * trust_share", "distrust * distrust_share"
        )
        received = seeds.union(contributions).filter("trust + distrust > 0")
        scores = summarize(
            received, ["host"], trust="sum(trust)", distrust="sum(distrust)"
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            scores, _ = checkpoints.store(scores)
    return scores


def _distinct_cross_host_links(links: DataFrame) -> DataFrame:
    return (
        links.filter("source <> '' AND target <> '' AND source <> target")
        .select("source", "target")
        .distinct()
    )


def _arcs(links: DataFrame, damping: float) -> DataFrame:
    """Build forward and reverse edges, weighted by the fraction of trust and distrust ``host`` sends to ``receiver``."""
    edges = links.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (host, receiver, is_along)"
    )
    degrees = summarize(edges, ["host", "is_along"], degree="count(*)")
    weight = f"{damping}D / degree"
    weight_exprs = (
        f"IF(is_along, {weight}, 0) AS trust_share",
        f"IF(is_along, 0, {weight}) AS distrust_share",
    )
    edges = salted_join(edges, degrees, ["host", "is_along"], spread_by=["receiver"])
    return materialize(edges.selectExpr("host", "receiver", *weight_exprs))
