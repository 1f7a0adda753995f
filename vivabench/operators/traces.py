"""Operators for the assistant's exported trace spans, called observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.json_values import DOCUMENT, parse_json
from vivabench.functions.times import micros_between
from vivabench.operators.graphs import resolve_roots
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import latest
from vivabench.operators.skew import HotKeys, salted_join

_IS_ERROR = f"{DOCUMENT['level'].string} = 'ERROR'"


def current_versions(export: DataFrame) -> DataFrame:
    """Return the latest record for each observation, with all columns."""
    return latest(export, ["observation_id"], ["updated_at", "export_id"])


def get_valid_filters(filters: DataFrame) -> DataFrame:
    """Drop saved filters that have a null in any condition, since they can never match."""
    return filters.filter(
        "forall(conditions, term -> term.field_name IS NOT NULL AND term.wanted IS NOT NULL)"
    )


def match_filters(observations: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per saved filter and observation whose body meets all of the filter's string equality conditions.

    The join key is a hash of the filter's first condition. Filters without conditions use a sentinel key that every
    observation emits. The remaining conditions are evaluated on the resulting candidates, which avoids a cross join.
    """
    keyed_filters = get_valid_filters(filters).selectExpr(
        "filter_id",
        "conditions",
        "IF(size(conditions) = 0, 0L, xxhash64(get(conditions, 0).field_name, get(conditions, 0).wanted)) AS _anchor",
    )
    join_keys_expr = """array_distinct(array_append(coalesce(
        transform(map_entries(_fields), field -> xxhash64(field.key, STRING(field.value))), array()), 0L))"""
    keyed_observations = (
        parse_json(observations, "body")
        .selectExpr(
            *observations.columns, f"{DOCUMENT.cast('MAP<STRING, BINARY>')} AS _fields"
        )
        .selectExpr("*", f"explode({join_keys_expr}) AS _anchor")
    )
    matches_condition = (
        "STRING(try_element_at(_fields, condition.field_name)) <=> condition.wanted"
    )
    return (
        salted_join(
            keyed_observations, keyed_filters, ["_anchor"], spread_by=["observation_id"]
        )
        .filter(f"forall(conditions, condition -> {matches_condition})")
        .selectExpr("filter_id", *observations.columns)
    )


def summarize_usage_by_trace(observations: DataFrame) -> DataFrame:
    """Compute span, model call and error counts, model token usage, and start and end times per trace."""

    def build_token_count_expr(direction: str) -> str:
        return f"IF(is_generation, greatest(try_cast({DOCUMENT['usage'][direction].integer} AS INT), 0), 0)"

    spans = parse_json(observations.filter("trace_id IS NOT NULL"), "body").selectExpr(
        "*",
        f"{DOCUMENT['type'].string} = 'GENERATION' AS is_generation",
        f"{_IS_ERROR} AS is_error",
    )
    return summarize(
        spans,
        ["trace_id"],
        observations="count(1)",
        generations="count_if(is_generation)",
        errors="count_if(is_error)",
        input_tokens=f"sum({build_token_count_expr('input')})",
        output_tokens=f"sum({build_token_count_expr('output')})",
        started_at="min(started_at)",
        ended_at="max(ended_at)",
    )


def explain_outcomes(
    outcomes: DataFrame, observations: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Join each traced question's outcome with its conversation's span count, error count and slowest child span.

    ``census`` is used for skew detection. It should be cheap to compute and contain the same conversations as
    ``outcomes``, such as the message log.
    """
    duration = micros_between("started_at", "ended_at")
    spans = parse_json(
        observations.filter("conversation_id IS NOT NULL"), "body"
    ).selectExpr(
        "conversation_id",
        f"{_IS_ERROR} AS is_error",
        f"""IF(parent_id IS NOT NULL AND ended_at >= started_at,
            struct(-{duration} AS speed, observation_id, {DOCUMENT["name"].string} AS name), NULL) AS inner_step""",
    )
    conversation_stats = summarize(
        spans,
        ["conversation_id"],
        observations="count(1)",
        errors="count_if(is_error)",
        slowest="min(inner_step)",
    )
    return salted_join(
        outcomes,
        conversation_stats,
        ["conversation_id"],
        spread_by=["message_id"],
        census=census,
    ).selectExpr(
        "message_id",
        "outcome",
        "latency_ms",
        "observations",
        "errors",
        "slowest.observation_id AS slowest_observation_id",
        "slowest.name AS slowest_name",
        "-slowest.speed DIV 1000 AS slowest_ms",
    )


def resolve_call_trees(
    observations: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Resolve the root and depth of each observation, flagging 'orphaned' and 'cyclic' chains.

    A parent can belong to any trace but is almost always in the same one as its child. Repartitioning by trace, with
    salting for very large traces, therefore lets most traversals finish without a join.
    """
    salt_expr = HotKeys.find(
        observations if census is None else census, ["trace_id"]
    ).salt(["observation_id"])
    by_trace = observations.repartition(
        "trace_id", F.expr(salt_expr)
    ).sortWithinPartitions("trace_id")
    resolved = resolve_roots(
        by_trace.selectExpr("observation_id AS node", "parent_id AS parent")
    )
    return resolved.selectExpr(
        "node AS observation_id", "chain_state", "top AS top_id", "INT(depth) AS depth"
    )
