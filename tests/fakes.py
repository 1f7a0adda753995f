"""In-process fakes for remote services. All records, responses and secrets are synthetic test data."""

import json
import math
import sys
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from pyspark import TaskContext, cloudpickle

from vivabench.sources.pacing import Clock
from vivabench.sources.transport import Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECRET = "made-up-secret"


@dataclass(frozen=True)
class CallLog:
    """File-backed call log that tasks in other processes can append to."""

    path: Path

    def note(self, call):
        """Record a call and return the number of times it has been made."""
        with self.path.open("a") as file:
            file.write(json.dumps(call) + "\n")
        return self.path.read_text().splitlines().count(json.dumps(call))

    def made(self):
        return (
            [json.loads(line) for line in self.path.read_text().splitlines()]
            if self.path.exists()
            else []
        )


def make_record_service(
    calls, total, down_from=None, reports_total=True, empty_tries=0
):
    """Return a transport that paginates ``total`` records and fails at offsets from ``down_from`` onward.

    The first attempt at offset 10 is throttled. The first ``empty_tries`` attempts at offset 20 return an empty page.
    """

    def transport(request):
        offset, limit = map(json.loads(request.body).get, ("offset", "limit"))
        attempt = calls.note(offset)
        if attempt == 1 and offset == 10:
            return Response(429, "")
        if attempt <= empty_tries and offset == 20:
            limit = 0
        if down_from is not None and offset >= down_from:
            raise ConnectionError(SECRET)
        data = [
            {"id": i, "idRefIntegracionAlumno": i}
            for i in range(offset, min(offset + limit, total))
        ]
        return Response(
            200,
            json.dumps(
                {"data": data, "meta": {"totalCount": total} if reports_total else {}}
            ),
        )

    return transport


def make_list_service(calls, records, sizes=None, down=(), meta=None):
    """Return a transport that paginates ``records`` and fails at offsets in ``down``. ``sizes`` overrides the page size."""

    def transport(request):
        offset, limit = map(json.loads(request.body).get, ("offset", "limit"))
        calls.note([offset, limit])
        if offset in down:
            raise ConnectionError(SECRET)
        data = records[
            offset : offset + (sizes[offset % len(sizes)] if sizes else limit)
        ]
        return Response(
            200,
            json.dumps(
                {
                    "data": data,
                    "meta": {"totalCount": len(records)} if meta is None else meta,
                }
            ),
        )

    return transport


class FakeClock(Clock):
    seconds = 0.0

    def now(self):
        return datetime.fromtimestamp(self.seconds, timezone.utc)

    def monotonic(self):
        return self.seconds

    def sleep(self, seconds):
        self.seconds += seconds


class TokenBucket:
    """Transport with a token-bucket rate limit and 1 ms latency. Sends Retry-After on a 429 if ``says_when`` is set."""

    def __init__(self, clock, per_second, burst, says_when):
        self.clock = clock
        self.per_second = per_second
        self.burst = burst
        self.says_when = says_when
        self.tokens, self.filled_at = burst, 0

    def __call__(self, request):
        self.clock.sleep(0.001)
        self.tokens = min(
            self.burst,
            self.tokens + (self.clock.seconds - self.filled_at) * self.per_second,
        )
        self.filled_at = self.clock.seconds
        if self.tokens >= 1:
            self.tokens -= 1
            return Response(200, "{}")
        retry_after = math.ceil((1 - self.tokens) / self.per_second)
        return Response(
            429, None, {"retry-after": str(retry_after)} if self.says_when else {}
        )


def make_lookup_services(calls):
    """Return a transport where student 1 has all data, 2 has no plan and needs a retry, 3 is unknown and 4 times out."""
    subject = {
        "reconocimientos": None,
        "numeroMatriculas": 1,
        "convocatorias": [{"anyoAcademico": "2025-2026"}],
    }
    bodies = {
        "plan": {"expedientes": [{"idRefPlan": 77}]},
        "teaching_start": [{"C_dtFinCurso": "2030-01-01"}],
        "library_loans": {"prestamos": [{"devuelto": False}, {"devuelto": True}]},
    }

    def transport(request):
        attempt = calls.note(
            [request.service, request.method, request.url, request.body]
        )
        student_id = request.url[-1]
        if student_id == "4":
            raise TimeoutError(SECRET)
        if student_id == "3" or (student_id, request.service) == ("2", "plan"):
            return Response(404, "{}")
        if student_id == "2" and attempt == 1:
            return Response(503, None)
        return Response(
            200, json.dumps(bodies.get(request.service, {"asignaturas": [subject]}))
        )

    return transport


def make_trace_service(failing_page=None):
    """Return a transport that serves three pages per query, each repeating the previous page's last observation."""

    def transport(request):
        params = {
            name: values[0]
            for name, values in parse_qs(urlsplit(request.url).query).items()
        }
        page = int(params.pop("page"))
        data = [{"id": f"o{i}", "traceId": "t", **params} for i in (page - 1, page)]
        return Response(
            500 if page == failing_page else 200,
            json.dumps({"data": data, "meta": {"totalPages": 3}}),
        )

    return transport


class EchoingChat:
    """Fake chat that echoes each question and replies in uppercase. Special texts trigger no reply, a 502 or a reset."""

    def __init__(self, calls):
        self.calls = calls
        self.conversation_id = uuid.uuid4().hex
        self.frames = []

    def token(self):
        return 200

    def open(self):
        return 201, self.conversation_id

    def send(self, envelope):
        message = json.loads(envelope)
        assert message["conversation"] == {"id": self.conversation_id} and message[
            "timestamp"
        ].endswith("Z")
        attempt = self.calls.note(
            [message["text"], message["channelData"]["impersonatedStudentId"]]
        )
        if message["text"] == "crash":
            raise ConnectionResetError(SECRET)
        if message["text"] == "refuse once" and attempt == 1:
            return 502
        reply = {
            "type": "message",
            "from": {"id": "bot", "role": "bot"},
            "text": message["text"].upper(),
        }
        activities = [message] if message["text"] == "silence" else [message, reply]
        self.frames += [
            b"\xff",
            *[
                json.dumps({"activities": [activity]}).encode()
                for activity in activities
            ],
        ]
        return 200

    def receive(self, timeout):
        return self.frames.pop(0) if self.frames else None

    def close(self):
        self.frames.clear()


class SlowChat(EchoingChat):
    """Fake chat that delays each reply by 0.5 seconds."""

    def send(self, envelope):
        self.ready_at = time.monotonic() + 0.5
        return super().send(envelope)

    def receive(self, timeout):
        delay = (
            max(self.ready_at - time.monotonic(), 0)
            if len(self.frames) == 1
            else 0 if self.frames else timeout
        )
        time.sleep(min(delay, timeout))
        return super().receive(timeout) if delay <= timeout else None


class BarrierChat(EchoingChat):
    """Fake chat that logs opens and closes, and blocks replies until ``barrier_size`` conversations have been opened."""

    def __init__(self, calls, connection_log, barrier_size):
        super().__init__(calls)
        self.doors = connection_log
        self.crowd = barrier_size

    def open(self):
        self.doors.note(1)
        return super().open()

    def receive(self, timeout):
        deadline = time.monotonic() + timeout
        while self.doors.made().count(1) < self.crowd:
            if time.monotonic() > deadline:
                return None
            time.sleep(0.05)
        return super().receive(timeout)

    def close(self):
        self.doors.note(-1)


def make_throttling_host(calls):
    def transport(request):
        calls.note(request.service)
        return Response(429, "")

    return transport


def redirecting_host(request):
    """Return a same-origin redirect for student 1, a cross-origin redirect for 2 and a redirect loop for 3."""
    redirects = {"1": "/moved", "2": "https://other.invalid/moved", "3": request.url}
    if request.url[-1] in redirects:
        return Response(302, '{"moved":true}', {"location": redirects[request.url[-1]]})
    return Response(200, json.dumps({"url": request.url}))


def make_model_host(calls):
    """Return a transport that serves ``[len(text), 1]`` embeddings and fixed logprobs, rejecting batches with "poison"."""

    def transport(request):
        body = json.loads(request.body)
        texts = body.get("input") or body["prompt"]
        if "poison" in texts:
            return Response(400, "")
        for text in texts:
            calls.note([request.service, text])
        items = [
            {
                "index": i,
                "embedding": [len(text), 1],
                "logprobs": {"token_logprobs": [None, -1.0, -1.0]},
            }
            for i, text in enumerate(texts)
        ]
        return Response(200, json.dumps({"data": items[::-1], "choices": items[::-1]}))

    return transport


def fail_first_attempt(calls):
    """Return a ``mapInArrow`` function that passes batches through, then fails on the task's first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            calls.note("lost")
            time.sleep(2)
            raise ConnectionAbortedError("the executor was lost")

    return inject_failure
