from collections import Counter

from tests.brute_force import lookups
from tests.brute_force.common import group_by
from tests.brute_force.conversations import (
    answered,
    delivered,
    concat_replies,
    messages,
    waits,
)
from tests.brute_force.scoring import get_question_topics


def answer_consistency(tables):
    for group_key, rows in group_by(
        answered(tables), lambda row: (row[0].question_id, row[0].release_no)
    ).items():
        counts = Counter(sorted(concat_replies(replies) for _, replies, _ in rows))
        top_answer, top_count = counts.most_common(1)[0]
        if group_key[0] is not None and len(rows) > 1:
            yield *group_key, len(rows), len(counts), top_answer, top_count / len(rows)


def question_bank_coverage(tables):
    groups = [
        group_by((row[0] for row in rows), lambda m: m.question_id)
        for rows in (waits(tables), answered(tables))
    ]
    for question_id, topic in get_question_topics(tables).items():
        releases = [
            [message.release_no for message in by_question[question_id]]
            for by_question in groups
        ]
        yield question_id, topic, *map(len, releases), *[
            max(release_nos, default=None) for release_nos in releases
        ]


def impersonation_audit(tables):
    topics = get_question_topics(tables)
    is_qualified = {
        (row.category, row.student): row.count > 0
        for row in lookups.get_current_lookups(tables)
    }
    sent = [
        m
        for m in messages(tables)
        if delivered(m) and topics.get(m.question_id) in lookups.CATEGORIES
    ]
    for (release, category), rows in group_by(
        sent, lambda m: (m.release_no, topics[m.question_id])
    ).items():
        counts = Counter(
            is_qualified.get((category, message.student_id)) for message in rows
        )
        yield release, category, len(rows), counts[True], counts[False], counts[None]
