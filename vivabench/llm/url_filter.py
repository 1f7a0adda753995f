"""Allow or block pages by URL, using a matching rule if there is one and the host's link-graph scores otherwise.

Hosts matched by rules are the seeds from which ``host_graph`` propagates trust and distrust to other hosts.
Results are computed per host and then joined to the pages. Small per-domain rule sets are inlined as an array on each
host row; large ones are matched with a join on path prefixes. No Python code runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vivabench.functions.sql import with_pushdown_barrier, listed, literal
from vivabench.llm.documents import pack_rows, sparing_disk, unpack_rows
from vivabench.llm.host_graph import (
    extract_host,
    lowercase_host,
    extract_path,
    propagate_trust,
)
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize, materialize_with_metrics

# Field order sets rule precedence: total length, then 'block' over 'allow', then host length.
_RULE_STRUCT = "struct(length(domain || prefix) AS length, verdict, length(domain) AS depth, domain, prefix)"
_BEST_RULE = with_pushdown_barrier(
    "greatest(array_max(filter(rules, rule -> startswith(path, rule.prefix))), joined_rule)"
)


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a ``host``, ``path``, ``verdict`` table from a small mapping such as ``{"example.com/ads/": "block"}``."""
    parsed_rules = [
        ((host := rule.partition("/")[0]), rule[len(host) :], verdict)
        for rule, verdict in verdicts.items()
    ]
    rows_sql = listed(f"struct({listed(map(literal, rule))})" for rule in parsed_rules)
    return spark.sql(
        f"SELECT inline(CAST(array({rows_sql}) AS ARRAY<STRUCT<host STRING, path STRING, verdict STRING>>))"
    )


@dataclass(frozen=True)
class UrlFilter:
    """Block hosts whose distrust is at least ``min_distrust`` and at least ``threshold * (trust + distrust)``.

    A fully blocked seed has a distrust of 1; if only one host links to it, that host gets ``damping`` times as much.
    Scores propagate up to ``steps`` hops. Unknown hosts are allowed. ``max_carried_rules`` limits how many rules per
    domain are inlined in a row and does not affect the result.
    """

    threshold: float = 0.7
    min_distrust: float = 0.25
    damping: float = 0.85
    steps: int = 20
    max_carried_rules: int = 32

    def __post_init__(self):
        if not (
            0 <= self.threshold <= 1 and 0 <= self.damping < 1 and self.min_distrust > 0
        ):
            raise ValueError(
                "The threshold and the damping lie between 0 and 1, and blocking needs some distrust."
            )

    def judge(
        self,
        pages: DataFrame,
        rules: DataFrame,
        links: DataFrame,
        seeds: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` to each page.

        A rule matches its ``host`` and all subdomains if the page's path starts with the rule's ``path``, which may be
        null. The longest rule takes precedence, then 'block' over 'allow', then the longer host. Any other ``verdict``
        raises an error. A host's seed trust and distrust are the fractions of its pages that rules allow and block.
        ``seeds`` may supply additional seeds as ``host``, ``trust`` and ``distrust``. ``links`` has ``source`` and
        ``target`` host columns.

        A null ``url``, or one without ``://``, gets an empty host and path and is allowed. Duplicate pages are kept
        and each counts towards the fractions. Any input table may be empty.
        """
        url_exprs = (
            f"{extract_host('url')} AS host",
            f"{extract_path('url')} AS path",
            "spark_partition_id() AS task",
        )
        packed_pages = pack_rows(pages, *url_exprs)
        urls = pages.selectExpr(*url_exprs)
        with sparing_disk(pages):
            matching_rules = _MatchingRules.find(urls, rules, self.max_carried_rules)
            urls_with_rule = matching_rules.with_winner(
                salted_join(urls, matching_rules.by_host, ["host"], spread_by=["task"]),
                "rule",
            )
            seed_aggs = {
                "trust": "avg(INT(rule.verdict <=> 'allow'))",
                "distrust": "avg(INT(rule.verdict <=> 'block'))",
            }
            seed_scores = summarize(urls_with_rule, ["host"], **seed_aggs)
            seed_scores = (
                seed_scores
                if seeds is None
                else seed_scores.union(seeds.select(seed_scores.columns))
            )
            hosts = materialize(
                self.judge_hosts(links, seed_scores).join(
                    matching_rules.by_host, "host", "full"
                )
            )
        scored_pages = salted_join(
            packed_pages, hosts, ["host"], "left", spread_by=["task"], census=urls
        )
        return unpack_rows(
            matching_rules.with_winner(scored_pages, "winner"),
            host="host",
            path="path",
            rule="winner.domain || winner.prefix",
            verdict="coalesce(winner.verdict, verdict, 'allow')",
            trust="coalesce(trust, 0)",
            distrust="coalesce(distrust, 0)",
        )

    def judge_hosts(self, links: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return the ``trust``, ``distrust`` and ``verdict`` of each ``host`` reachable from the seeds."""
        # Round so that floating-point summation order cannot flip the verdict of a host at the threshold.
        rounded_exprs = [
            f"round({column}, 9) AS {column}" for column in ("trust", "distrust")
        ]
        is_blocked = f"distrust >= greatest({self.min_distrust}D, round({self.threshold}D * (trust + distrust), 9))"
        scores = propagate_trust(links, seeds, self.damping, self.steps).selectExpr(
            "host", *rounded_exprs
        )
        return scores.selectExpr("*", f"IF({is_blocked}, 'block', 'allow') AS verdict")


@dataclass(frozen=True)
class _MatchingRules:
    """Inlined ``rules`` per host, plus the best ``joined_rule`` per path if any domain exceeds the inline limit."""

    urls: DataFrame
    by_host: DataFrame
    by_path: DataFrame | None

    @classmethod
    def find(
        cls, urls: DataFrame, rules: DataFrame, max_inline_rules: int
    ) -> _MatchingRules:
        verdict_expr = "IF(verdict IN ('allow', 'block'), verdict, raise_error('A rule must say allow or block.'))"
        columns = (
            f"{lowercase_host('host')} AS domain",
            "coalesce(path, '') AS prefix",
            f"{verdict_expr} AS verdict",
        )
        rules = summarize(
            rules.filter("host <> ''").selectExpr(*columns),
            ["domain", "prefix"],
            verdict="max(verdict)",
        )
        rules = materialize(
            rules.selectExpr("domain", "prefix", f"{_RULE_STRUCT} AS rule")
        )
        domain_stats = summarize(
            rules, ["domain"], size="count(*)", lengths="collect_set(length(prefix))"
        )
        large_domains = domain_stats.filter(f"size > {max_inline_rules}").selectExpr(
            "domain", "struct(domain, lengths) AS crowd"
        )
        large_domains, metrics = materialize_with_metrics(large_domains, domains="1")
        inline_rules = salted_join(
            rules, large_domains, ["domain"], "left_anti", spread_by=["prefix"]
        ).drop("prefix")

        candidates = inline_rules.unionByName(large_domains, allowMissingColumns=True)
        candidates = salted_join(
            _explode_host_domains(urls, rules),
            candidates,
            ["domain"],
            spread_by=["host"],
        )
        hosts = materialize(
            summarize(
                candidates,
                ["host"],
                rules="collect_list(rule)",
                crowds="collect_list(crowd)",
            )
        )
        return cls(
            urls,
            hosts.drop("crowds"),
            _match_rules_by_path(urls, hosts, rules) if metrics["domains"] else None,
        )

    def with_winner(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the highest-precedence matching rule as ``output_col``. ``df`` must already be joined to ``by_host``."""
        if self.by_path is None:
            df = df.selectExpr("*", "NULL AS joined_rule")
        else:
            df = salted_join(
                df,
                self.by_path,
                ["host", "path"],
                "left",
                spread_by=["task"],
                census=self.urls,
            )
        return df.selectExpr("*", f"{_BEST_RULE} AS {output_col}")


def _explode_host_domains(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``host`` into its ``domain`` suffixes, itself included, up to the rules' maximum label count."""
    max_depth = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains_expr = f"explode(array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels))))"
    return (
        urls.select("host").distinct().selectExpr("host", f"{domains_expr} AS domain")
    )


def _match_rules_by_path(
    urls: DataFrame, hosts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find the best rule per host and path, with one join key per distinct prefix length rather than one per rule."""
    prefix_lengths = hosts.selectExpr("host", "inline(crowds)")
    prefix_expr = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS prefix"
    candidates = salted_join(
        urls, prefix_lengths, ["host"], spread_by=["task"]
    ).selectExpr("host", "path", "task", "domain", prefix_expr)
    matches = salted_join(candidates, rules, ["domain", "prefix"], spread_by=["task"])
    return materialize(summarize(matches, ["host", "path"], joined_rule="max(rule)"))
