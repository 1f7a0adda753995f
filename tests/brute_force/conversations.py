import io
import itertools
import zipfile
from collections import Counter
from types import SimpleNamespace as Row
from xml.dom import minidom

from tests.brute_force.common import (
    INVALID_JSON,
    MICROS_PER_SECOND,
    group_by,
    member,
    micros_to_datetime,
    newest,
    deduplicate,
    parse,
    quantile,
)

REPLY_TIMEOUT_MICROS = 120 * MICROS_PER_SECOND


def sent_order(message):
    return message.sent_at, message.message_id


def messages(tables):
    return sorted(deduplicate(tables["sent_messages"], "message_id"), key=sent_order)


def delivered(message):
    statuses = message.token_status, message.open_status, message.send_status
    return statuses == (200, 201, 200) and None not in (
        message.question,
        message.conversation_id,
    )


def decode_frame(frame):
    """Return the frame's list of activities, or an error code if it cannot be extracted."""
    try:
        payload = parse(frame.payload.decode())
    except UnicodeDecodeError:
        return "bad_utf8"
    if payload is INVALID_JSON:
        return "bad_json" if frame.payload else "empty"
    frame_activities = member(payload, "activities", list)
    return "no_activities" if frame_activities is None else frame_activities


def activities(tables):
    for frame in sorted(
        deduplicate(tables["chat_frames"], "frame_id"),
        key=lambda f: (f.received_at, f.frame_id),
    ):
        for position, activity in enumerate(decode_frame(frame)):
            if isinstance(activity, dict):
                sender = {
                    name: member(activity.get("from"), name, str)
                    for name in ("id", "role")
                }
                content = {
                    name: member(activity, name, str) for name in ("type", "text")
                }
                yield Row(**vars(frame), **sender, **content, place=position)


def filter_replies_by_role(tables):
    return [
        activity
        for activity in activities(tables)
        if activity.type == "message" and activity.role != "user"
    ]


def group_by_conversation(rows):
    return group_by(rows, lambda row: row.conversation_id)


def waits(tables):
    """Yield each isolated message with the replies in the next reply frame and the latency in microseconds."""
    replies_by_conversation = group_by_conversation(filter_replies_by_role(tables))
    for message in messages(tables):
        if message.ask_mode == "isolated":
            candidates = [
                r
                for r in replies_by_conversation[message.conversation_id]
                if r.received_at >= message.sent_at
            ]
            replies = [
                reply
                for reply in candidates
                if reply.frame_id == candidates[0].frame_id and delivered(message)
            ]
            yield message, replies, (
                replies[0].received_at - message.sent_at if replies else None
            )


def answered(tables):
    return [
        (m, replies, latency)
        for m, replies, latency in waits(tables)
        if replies and latency < REPLY_TIMEOUT_MICROS
    ]


def concat_replies(replies):
    return "\n".join(reply.text or "" for reply in replies)


def iter_conversations(tables, sent_messages):
    received = group_by_conversation(
        a for a in activities(tables) if a.type == "message" and a.text
    )
    for conversation_id, sent in group_by_conversation(sent_messages).items():
        yield conversation_id, sent, [
            a for a in received[conversation_id] if a.id != sent[0].sender_id
        ]


def sessions(tables):
    return iter_conversations(
        tables,
        [m for m in messages(tables) if m.ask_mode == "session" and delivered(m)],
    )


def decode_frames(tables):
    for a in activities(tables):
        yield a.frame_id, a.place, a.conversation_id, a.received_at, a.type, a.text, a.id, a.role


def quarantine_frames(tables):
    frames = deduplicate(tables["chat_frames"], "frame_id")
    return [
        (f.frame_id, f.conversation_id, decode_frame(f), len(f.payload))
        for f in frames
        if isinstance(decode_frame(f), str)
    ]


def replies_by_role(tables):
    for a in filter_replies_by_role(tables):
        yield a.frame_id, a.place, a.conversation_id, (
            "unknown" if a.role is None else a.role
        ), a.text or ""


def replies_by_sender(tables):
    for conversation_id, _, replies in iter_conversations(tables, messages(tables)):
        for reply_no, reply in enumerate(replies, 1):
            yield conversation_id, reply_no, reply.frame_id, reply.place, reply.text


def build_message_envelopes(tables):
    for m in messages(tables):
        timestamp = f"{micros_to_datetime(m.sent_at):%Y-%m-%dT%H:%M:%S.%fZ}"
        envelope = {
            "type": "message",
            "from": {"id": m.sender_id, "name": m.sender_id, "role": "user"},
            "channelId": "directline",
            "channelData": {
                "studentId": m.sender_id,
                "impersonatedStudentId": m.student_id,
                "timezoneOffset": -120,
            },
            "locale": "es-ES",
            "text": m.question,
            "conversation": {"id": m.conversation_id},
            "timestamp": timestamp,
        }
        if None not in (m.question, m.conversation_id):
            yield m.message_id, m.conversation_id, timestamp, envelope


def first_reply(tables):
    for message, replies, latency in answered(tables):
        for reply in replies:
            yield message.message_id, reply.place, reply.frame_id, message.question, reply.text or "", latency // 1000


def question_outcomes(tables):
    for m, replies, latency in waits(tables):
        conditions = {
            "no_question": m.question is None,
            "token_failed": m.token_status != 200,
            "open_failed": m.open_status != 201 or m.conversation_id is None,
            "send_failed": m.send_status != 200,
            "silent": not replies,
            "late": replies and latency >= REPLY_TIMEOUT_MICROS,
            "answered": True,
        }
        outcome = next(name for name, condition in conditions.items() if condition)
        yield m.message_id, m.release_no, outcome, latency and latency // 1000, len(
            replies
        )


def release_reply_report(tables):
    for release, rows in group_by(
        question_outcomes(tables), lambda row: row[1]
    ).items():
        counts = [
            Counter(row[2] for row in rows)[outcome]
            for outcome in ("answered", "late", "silent")
        ]
        latencies = [row[3] for row in rows if row[2] == "answered"]
        rate = counts[0] / sum(counts) if sum(counts) else None
        yield release, len(rows), *counts, len(rows) - sum(counts), rate, quantile(
            latencies, 0.5
        ), quantile(latencies, 0.95)


def answer_changes_between_releases(tables):
    for question_id, rows in group_by(
        answered(tables), lambda row: row[0].question_id
    ).items():
        answers = {
            message.release_no: concat_replies(replies) for message, replies, _ in rows
        }
        for prev_release, release in itertools.pairwise(sorted(answers)):
            if question_id is not None and answers[prev_release] != answers[release]:
                yield question_id, release, prev_release, answers[
                    prev_release
                ], answers[release]


def ask_scripted_sessions(tables):
    for conversation_id, sent, replies in sessions(tables):
        for turn, (m, r) in enumerate(itertools.zip_longest(sent, replies), 1):
            yield conversation_id, turn, m and m.message_id, m and m.question, r and r.frame_id, r and r.text


def pair_session_replies_by_time(tables):
    for conversation_id, sent, replies in sessions(tables):
        for reply_no, reply in enumerate(replies, 1):
            prior = [
                message for message in sent if message.sent_at <= reply.received_at
            ]
            pairing = (None, None, None)
            if prior:
                pairing = (
                    prior[-1].message_id,
                    (reply.received_at - prior[-1].sent_at) // 1000,
                    reply_no - len(prior),
                )
            yield conversation_id, reply_no, reply.frame_id, *pairing


def export_answer_text(tables):
    escapes = str.maketrans({"\\": r"\\", "\n": r"\n", "\r": r"\r"})
    return [
        (reply.text.translate(escapes),)
        for _, _, replies in sessions(tables)
        for reply in replies
    ]


def export_answer_workbooks(tables):
    for message, replies, _ in answered(tables):
        for reply in replies:
            yield message.release_no, message.question[:32_767], (reply.text or "")[
                :32_767
            ]


def workbook_export_audit(tables):
    rows = [
        (m.release_no, m.question, reply.text or "")
        for m, replies, _ in answered(tables)
        for reply in replies
    ]
    for release in {row[0] for row in rows}:
        pairs = [row[1:] for row in rows if row[0] == release]
        yield release, len(pairs), sum(
            len(cell) > 32_767 for pair in pairs for cell in pair
        ), len(pairs), 0, 0, 0


def export_session_workbooks(tables):
    for conversation_id, turn, _, question, _, answer in ask_scripted_sessions(tables):
        yield conversation_id, turn, question and question[:32_767], answer and answer[
            :32_767
        ]


def reply_timeout_stream(tables):
    for m, replies, latency in waits(tables):
        if delivered(m) and (not replies or latency >= REPLY_TIMEOUT_MICROS):
            yield m.message_id, m.conversation_id, m.release_no, m.sent_at + REPLY_TIMEOUT_MICROS


def read_first_sheet(workbook_bytes):
    """Return the text of each cell in a workbook's first sheet, keyed by column letters and row number."""
    archive = zipfile.ZipFile(io.BytesIO(workbook_bytes))

    def find_elements(path, tag):
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if path in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = relationships[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(f"xl/{sheet_path}", "c"):
        column = cell.getAttribute("r").rstrip("0123456789")
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "t") + get_text(cell, "v")
        )
        cells[column, int(cell.getAttribute("r")[len(column) :])] = value
    return cells


def read_question_workbooks(tables):
    for file in tables["question_workbooks"]:
        try:
            cells = read_first_sheet(file.file_bytes)
        except zipfile.BadZipFile:
            continue
        question_columns = [
            column
            for (column, row_no), value in cells.items()
            if (row_no, value) == (1, "QUESTION")
        ]
        for (column, row_no), value in cells.items():
            if column in question_columns[:1] and row_no > 1 and value:
                yield file.file_path, row_no, value


def ask_workbook_questions(tables):
    latest_by_question = newest(
        waits(tables), lambda row: row[0].question, lambda row: sent_order(row[0])
    )
    for path, row_no, question in read_question_workbooks(tables):
        _, replies, latency = latest_by_question.get(question, (None, [], None))
        for reply in replies:
            if latency < REPLY_TIMEOUT_MICROS:
                yield path, row_no, reply.place, question, reply.text or ""


first_reply_stream = first_reply
session_pairing_stream = ask_scripted_sessions
