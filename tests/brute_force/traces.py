from tests.brute_force.common import group_by, member, newest, parse, drop_nulls
from tests.brute_force.conversations import question_outcomes


def get_latest_observations(tables):
    return newest(
        tables["trace_observations"],
        lambda obs: obs.observation_id,
        lambda obs: (obs.updated_at, obs.export_id),
    )


def get_body_field(observation, name):
    return member(parse(observation.body), name, str)


def errors(observations):
    return sum(
        get_body_field(observation, "level") == "ERROR" for observation in observations
    )


def trace_mirror_stream(tables):
    for obs in get_latest_observations(tables).values():
        timestamps = obs.updated_at, obs.started_at, obs.ended_at
        yield obs.observation_id, obs.export_id, obs.trace_id, obs.parent_id, obs.conversation_id, *timestamps, obs.body


def export_trace_observations(tables):
    for obs in get_latest_observations(tables).values():
        for trace_filter in tables["trace_filters"]:
            conditions = trace_filter.conditions
            if all(
                cond
                and cond["wanted"] is not None
                and get_body_field(obs, cond["field_name"]) == cond["wanted"]
                for cond in conditions
            ):
                yield trace_filter.filter_id, obs.observation_id, obs.export_id, obs.trace_id, obs.body


def trace_usage_rollup(tables):
    for trace_id, observations in group_by(
        get_latest_observations(tables).values(), lambda obs: obs.trace_id
    ).items():
        usages = [
            member(parse(obs.body), "usage")
            for obs in observations
            if get_body_field(obs, "type") == "GENERATION"
        ]
        token_totals = [
            sum(
                count
                for count in drop_nulls(
                    member(usage, token_type, int) for usage in usages
                )
                if 0 <= count < 2**31
            )
            for token_type in ("input", "output")
        ]
        started_at = min(
            drop_nulls(obs.started_at for obs in observations), default=None
        )
        ended_at = max(drop_nulls(obs.ended_at for obs in observations), default=None)
        if trace_id is not None:
            yield trace_id, len(observations), len(usages), errors(
                observations
            ), *token_totals, started_at, ended_at


def question_trace_breakdown(tables):
    conversation_ids = {
        message.message_id: message.conversation_id
        for message in tables["sent_messages"]
    }
    observations_by_conversation = group_by(
        get_latest_observations(tables).values(), lambda obs: obs.conversation_id
    )
    observations_by_conversation.pop(None, None)
    for message_id, _, outcome, latency, _ in question_outcomes(tables):
        if observations := observations_by_conversation[conversation_ids[message_id]]:
            child_spans = [
                obs
                for obs in observations
                if None not in (obs.parent_id, obs.started_at, obs.ended_at)
            ]
            valid_spans = [obs for obs in child_spans if obs.ended_at >= obs.started_at]
            slowest = min(
                valid_spans,
                key=lambda obs: (obs.started_at - obs.ended_at, obs.observation_id),
                default=None,
            )
            slowest_fields = (
                (
                    slowest.observation_id,
                    get_body_field(slowest, "name"),
                    (slowest.ended_at - slowest.started_at) // 1000,
                )
                if slowest
                else [None] * 3
            )
            yield message_id, outcome, latency, len(observations), errors(
                observations
            ), *slowest_fields


def trace_tree_depths(tables):
    parents = {
        observation_id: obs.parent_id
        for observation_id, obs in get_latest_observations(tables).items()
    }
    for observation_id in parents:
        path = [observation_id]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] in path:
            yield observation_id, "cyclic", None, None
        else:
            yield observation_id, (
                "rooted" if parents[path[-1]] is None else "orphaned"
            ), path[-1], len(path) - 1
