"""Generate small test tables with ties, duplicates, nulls, hot keys and malformed content.

All names, documents, chat turns and corrupted text in this module are synthetic test data.
"""

import io
import json
import random
import zipfile
from xml.sax.saxutils import escape

from tests.brute_force.common import MICROS_PER_SECOND, iso_to_micros
from tests.brute_force.lookups import CATEGORIES
from tests.brute_force.records import FIELDS, to_camel_case

MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
START = iso_to_micros("2025-10-26T00:30")

STUDENTS = [
    *map(str, range(1, 30)),
    "012",
    "",
    'q"\\\n',
    "{plan}{end_date}",
    "é",
    "\U0001f600",
    "\uffee",
    None,
]
TEXTS = [
    *(
        "",
        " ",
        "\u00a0\u3000",
        "\x1f",
        "¿Dónde está?",
        "¿Do\u0301nde está?",
        " hola  mundo\t",
        "uno\ndos\r\ntres\r",
    ),
    *(
        "=1+1",
        "<b>&amp;</b>",
        "C:\\notas\\n",
        "_x000D_ _x005F_",
        "\U0001f600 sí",
        "<|endoftext|>",
        "\x00\x0b\uffff",
    ),
    *("\ufeffhola", "hola\u2028mundo hola mundo", "mundo hola", "${env:HOME}"),
]
TIMES = [
    *(
        "2026-01-01",
        "2026-01-01T00:00",
        "2025-12-31T23:59:59.9999999",
        "2026-01-01T01:00:00+02:00",
        "2025-12-15",
    ),
    *(
        "2025-12-31 23:00-01:00",
        "2026-03-29T02:30:00",
        "2026-01-01T20:00+19:30",
        "2027-01-01T00:00:00.5Z",
        "2030",
    ),
    *(
        "0001-01-01T00:00:00",
        "2026-02-30",
        "2026-06-01Z",
        "2026-06-01T25:00",
        " 2026-06-01",
        "2026-06-01\n",
        "",
    ),
    *(
        "2026-06-01T10",
        "2026-06-01t10:00",
        "2026-06-01T10:00:60",
        "0000-01-01",
        "٢٠٢٦-06-01",
        "1500-01-01",
        None,
        7,
    ),
]
EDGE_CASE_VALUES = [
    *(None, True, False, 0, -3, 7, 12.0, 2.9, -0.5, 1e17),
    *("", "x", "012", " +4\u00a0", "1.0", "true", [], {}, [1]),
]
EDGE_CASE_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "0",
        "-0.0",
        "0e3",
        "false",
        "true",
        "7",
        "1e-9",
        '""',
        '" \\t"',
        '"ok"',
        '"0"',
        "NaN",
    ),
    *(
        '"{bad"',
        '"{}"',
        '" {\\"a\\":1}"',
        '"\\u00a0{\\"a\\":1}"',
        '"[{\\"a\\":1}] x"',
        '"[{\\"a\\":0}]"',
        '"[1]"',
    ),
    *(
        "[]",
        "[ ]",
        "[1,2]",
        '[{},{"a":1},{"a":2.5}]',
        '[[{"a":1}]]',
        "[null]",
        '["x",{"a":null}]',
        "{}",
        "{ }",
        "{bad",
    ),
    *(
        '{"a":null,"b":"\\u3000","c":[ ],"d":{}}',
        '{"a":0}',
        '{"a":false}',
        '{"a":"[]"}',
        '{"a":{"b":null}}',
        "1,2",
    ),
    *(
        '{"":[null]}',
        '{"a":1,"A":"x"}',
        '{"a":1,"a":1}',
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1}]',
        "{'a':1}",
    ),
    *('\ufeff{"a":1}', ' {"a":"\\u001f"}\n', "<html>", '{"a":01}'),
]


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, share=0.8):
        return default if self.random.random() < share else self.pick(*edge_cases)

    def some(self, make_item, max_items=3):
        items = [
            self.mostly(make_item(), *EDGE_CASE_VALUES, share=0.85)
            for _ in range(self.random.randint(0, max_items))
        ]
        return self.mostly(items, *EDGE_CASE_VALUES, share=0.92)

    def thing(self, share=0.85, **members):
        sampled_fields = {
            key: value
            for key, value in members.items()
            if self.random.random() < (1 + share) / 2
        }
        return {
            key: self.mostly(value, *EDGE_CASE_VALUES, share=share)
            for key, value in sampled_fields.items()
        }

    def body(self, value, share=0.85):
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        return self.mostly(
            text,
            text[:-1],
            text + "}",
            f" {text}\n",
            *self.random.sample(EDGE_CASE_JSON, 4),
            share=share,
        )

    def log(self, id_column, rows):
        """Assign random IDs unrelated to timestamp order, duplicate some rows and shuffle the result."""
        ids = self.random.sample(range(-5, 10 * len(rows)), len(rows))
        rows = [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
        rows += self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def student_records(self):
        return [
            {
                "id": record_id,
                "id_ref_integracion_alumno": self.mostly(self.pick(*STUDENTS), "1"),
                "id_ref_universidad": self.pick("1", "2", "3", None),
                "id_ref_tipo_estudio": self.mostly(
                    self.pick("10", "11", "12"), "010", "13", None
                ),
                "estado_display_name": self.mostly(
                    "ABIERTO", "abierto", "ABIERTO ", "", None, share=0.7
                ),
                "id_ref_tipo_documento_identificacion_pais": self.mostly(
                    "1-XA", "1-xa", "", None
                ),
                "alumno_nro_doc_identificacion": self.mostly(
                    self.pick("zx", " ZX", "\tzx", "ñ", "Ñ")
                    + str(self.random.randrange(30)),
                    " ",
                    None,
                ),
                "count_seguimientos": 0,
                "count_anotaciones": 0,
                "count_relacionados": 0,
                "created_at": self.pick(
                    START - MICROS_PER_DAY, START + 400 * MICROS_PER_DAY, None
                ),
                "api_fetched_at": self.pick(
                    -1, START - 1801 * MICROS_PER_SECOND, START, None
                ),
            }
            for record_id in range(80)
        ]

    def inbound_record(self):
        record = self.thing(
            0.93,
            id=self.random.randrange(100),
            idRefIntegracionAlumno=self.random.randrange(1, 40),
            idRefTipoEstudio=self.pick(10, "011", 12.0, 13),
            estadoDisplayName=self.pick("ABIERTO", "ABIERTO", "CERRADO"),
            fechaApertura=self.pick("ayer", 20240101),
            countAnotaciones=self.pick(1, "4", -3, 2.9, None),
            ID="ignored",
        )
        if self.random.random() < 0.3:
            record[to_camel_case(self.pick(*FIELDS))] = self.pick(
                *EDGE_CASE_VALUES, 2**63, 2**63 - 1, str(-(2**63)), "٣", 1e-30
            )
        if self.random.random() < 0.3:
            record["import_timestamp"] = self.pick(*TIMES)
        return self.mostly(record, *EDGE_CASE_VALUES, json.dumps(record), share=0.93)

    def record_pages(self):
        rows = []
        for load_id in range(30):
            start_offset, valid_probability = self.pick(0, 0, 40, 1_999_992), (
                0.99 if load_id == 0 else 0.88
            )
            for page_no in range(25 if load_id == 0 else self.random.randint(1, 5)):
                for _ in range(self.pick(1, 1, 2)):
                    data = [
                        self.inbound_record()
                        for _ in range(self.mostly(4, 0, 2, 5, share=valid_probability))
                    ]
                    meta = self.thing(totalCount=self.mostly(50, 51))
                    page = {
                        "load_id": load_id,
                        "page_offset": start_offset + 4 * page_no,
                        "page_limit": 4,
                    }
                    page["fetched_at"] = (
                        START + self.random.randrange(4) * MICROS_PER_SECOND // 2
                    )
                    page["http_status"] = self.mostly(
                        200, 304, 404, 503, None, share=valid_probability
                    )
                    rows.append(
                        {
                            **page,
                            "body": self.body(
                                {"data": data, "meta": meta}, valid_probability
                            ),
                        }
                    )
        return self.log("fetch_id", rows)

    def service_catalog(self):
        body_templates = [
            None,
            '"{id}"',
            '{"a":"{id}","p":{plan},"f":"{from_date}","e":"{end_date}"}',
            "['{id}'] \\ ${x}",
            "",
        ]
        return [
            {
                "category": category,
                "http_method": self.pick("GET", "POST"),
                "url_template": f"https://example.invalid/{category}"
                + self.pick("", "/{id}?a={id}&b={end_date}"),
                "body_template": body_templates[i % len(body_templates)],
                "plan_url_template": self.pick(
                    None, "https://example.invalid/plans/{id}/{plan}"
                ),
                "auth_header": "X-Api-Key",
            }
            for i, category in enumerate(CATEGORIES)
        ]

    def payload(self, category):
        def make_exam_session():
            return self.thing(
                anyoAcademico=self.pick("2023-2024", "2024-2025", "2029-2030"),
                nota=7.25,
            )

        def make_subject():
            fields = {
                "codigo": "A1",
                "numeroMatriculas": self.pick(0, 1, 2, 0.5),
                "convocatorias": self.some(make_exam_session),
            }
            return self.thing(
                **fields,
                **{
                    self.pick("reconocimientos", "Reconocimientos"): self.pick(None, [])
                },
            )

        def make_course():
            return self.thing(0.95, C_dtFinCurso=self.pick(*TIMES))

        if category in ("acknowledgement", "gradings"):
            return self.body({"asignaturas": self.some(make_subject, 5)})
        if category == "plan":
            return self.body(
                {
                    "expedientes": self.some(
                        lambda: self.thing(idRefPlan=self.pick(5, "5", 0, "", 'p"'))
                    )
                }
            )
        if category == "teaching_start":
            return self.body(
                self.some(
                    lambda: self.pick(
                        make_course(),
                        make_course(),
                        self.some(make_course),
                        [[make_course()]],
                    ),
                    6,
                )
            )
        if category == "library_loans":
            return self.body(
                {
                    "prestamos": self.some(
                        lambda: self.thing(devuelto=self.pick(True, False, "false"))
                    )
                }
            )
        return self.pick(*EDGE_CASE_JSON)

    def service_responses(self):
        timestamps = [
            START,
            START + 900 * MICROS_PER_SECOND,
            START + 900 * MICROS_PER_SECOND - 1,
            iso_to_micros("2025-12-01"),
            iso_to_micros("2025-12-02"),
        ]
        nested_categories = [
            "plan",
            "plan",
            "library_loans",
            "teaching_start",
            *["acknowledgement", "gradings"] * 3,
        ]
        rows = [
            {
                "call_id": self.mostly(self.random.randrange(400), 0, share=0.7),
                "attempt": self.pick(1, 1, 2, 3, 4),
                "category": category,
                "student_id": self.mostly(self.pick(*STUDENTS, "35"), "1", share=0.7),
                "plan_id": self.pick(None, None, "5", "0", "", 'p"'),
                "requested_at": self.pick(
                    *timestamps, timestamps[-1] - 1, timestamps[-1] + MICROS_PER_DAY
                ),
                "latency_ms": self.mostly(
                    self.random.randrange(-5, 400), None, 2**31 - 1
                ),
                "http_status": self.mostly(
                    200, 199, 201, 399, 400, 429, 500, 501, 503, None, share=0.65
                ),
                "error_text": self.pick(None, "timeout"),
                "body": self.payload(category),
            }
            for category in self.random.choices(
                [*CATEGORIES, *nested_categories, "EXAMS", "GRADINGS", ""], k=1600
            )
        ]
        return self.log("response_id", rows)

    def test_questions(self):
        return [
            {
                "question_id": question_id,
                "topic": self.pick(
                    "exams", "exams", "exams", "gradings", "general", "EXAMS", "", None
                ),
                **{
                    name: self.pick(*TEXTS, None)
                    for name in ("question", "expected_response", "context")
                },
            }
            for question_id in range(-5, 60)
        ]

    def workbook(self):
        xml_safe_texts = [
            text for text in TEXTS if text.isprintable() and "_x" not in text
        ] + ["uno\ndos\r\ntres\r"]
        shared_strings = [
            escape(text, {"\r": "&#13;"})
            for text in ["QUESTION", "question", *xml_safe_texts]
        ]

        def make_cell(address, string_index):
            inline_cell = f'<c r="{address}" t="inlineStr"><is><r><t>{shared_strings[string_index]}</t></r><r><t/></r></is></c>'
            edge_cases = f'<c r="{address}"><v>2025</v></c>', f'<c r="{address}"/>', ""
            return self.mostly(
                self.pick(
                    f'<c r="{address}" t="s"><v>{string_index}</v></c>', inline_cell
                ),
                *edge_cases,
            )

        def make_sheet():
            rows = [
                f'<row r="{row_no}">'
                + "".join(
                    make_cell(
                        f"{column}{row_no}",
                        self.random.randrange(len(shared_strings) if row_no > 1 else 2),
                    )
                    for column in "BC"
                )
                + "</row>"
                for row_no in (self.mostly(1, 2), 3, 4, 7, 8, 9)
            ]
            return f'<worksheet xmlns="urn:x"><sheetData>{"".join(rows)}</sheetData></worksheet>'

        def make_relationships(*relationships):
            items = [
                f'<Relationship Id="r{rel_id}" Type="urn:x/{rel_type}" Target="{target}"/>'
                for rel_id, rel_type, target in relationships
            ]
            return f'<Relationships xmlns="urn:r">{"".join(items)}</Relationships>'

        parts = {
            "_rels/.rels": make_relationships((1, "officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": '<workbook xmlns="urn:x" xmlns:r="urn:r"><sheets><sheet sheetId="2" r:id="r2"/>'
            '<sheet sheetId="1" r:id="r1"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": make_relationships(
                (1, "worksheet", "sheet1.xml"),
                (2, "worksheet", "sheet2.xml"),
                (3, "sharedStrings", "sharedStrings.xml"),
            ),
            "xl/sharedStrings.xml": f'<sst xmlns="urn:x">{"".join(f"<si><t>{text}</t></si>" for text in shared_strings)}</sst>',
            "xl/sheet1.xml": make_sheet(),
            "xl/sheet2.xml": make_sheet(),
        }
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, text in parts.items():
                archive.writestr(path, text)
        return self.mostly(
            buffer.getvalue(), buffer.getvalue()[:200], b"QUESTION\nhola", b""
        )

    def question_workbooks(self):
        return [
            {
                "file_path": f"f{i}.xlsx",
                "modified_at": START,
                "file_bytes": self.workbook(),
            }
            for i in range(24)
        ]

    def conversation(self):
        return self.mostly(
            f"c{self.random.randrange(40)}", "busy", "busy", "busy", "", share=0.6
        )

    def chat_time(self):
        return (
            START
            + self.pick(0, 1, 1999, 60 * MICROS_PER_SECOND, 120 * MICROS_PER_SECOND)
            + self.pick(0, 0, 120 * MICROS_PER_SECOND, 2 * MICROS_PER_DAY)
        )

    def sent_messages(self):
        rows = [
            {
                "release_no": self.pick(1, 2, 4, 5),
                "ask_mode": self.mostly(
                    self.pick("isolated", "isolated", "session"), "Isolated", share=0.97
                ),
                "conversation_id": self.mostly(
                    self.conversation(), None, "unheard", share=0.93
                ),
                "question_id": self.mostly(self.random.randrange(25), 0, 0, 999, None),
                "question": self.mostly(
                    self.pick(*TEXTS), None, "\U0001f600" * 33_000, share=0.95
                ),
                "sender_id": self.pick("7", "8"),
                "student_id": self.pick(*STUDENTS),
                "sent_at": self.chat_time(),
                "token_status": self.mostly(200, 201, None, share=0.95),
                "open_status": self.mostly(201, 200, None, share=0.95),
                "send_status": self.mostly(200, 502, None, share=0.95),
            }
            for _ in range(300)
        ]
        return self.log("message_id", rows)

    def chat_frames(self):
        def make_activity():
            sender = self.thing(
                id=self.pick("7", "8", "bot"),
                role=self.pick("user", "bot", "bot", "User"),
            )
            activity_type = self.mostly("message", "Message", "typing")
            return self.thing(
                0.9, type=activity_type, text=self.pick(*TEXTS), **{"from": sender}
            )

        def make_payload():
            text = (
                self.body(
                    {
                        self.mostly("activities", "Activities", share=0.97): self.some(
                            make_activity
                        )
                    },
                    0.92,
                )
                or ""
            )
            text = self.mostly(text, text.replace("message", "m\\u0065ssage"))
            return self.mostly(
                text.encode(),
                b"",
                b"\xff" + text.encode(),
                b'"\xed\xa0\x80"',
                share=0.92,
            )

        rows = [
            {
                "conversation_id": self.conversation(),
                "received_at": self.chat_time(),
                "payload": make_payload(),
            }
            for _ in range(600)
        ]
        return self.log("frame_id", rows)

    def sample_lines(self):
        def make_line():
            texts = {
                name: self.pick(*TEXTS)
                for name in ("actual_response", "expected_response", "context", "extra")
            }
            return self.mostly(
                self.body(self.thing(0.95, **texts), 0.9),
                "\u00a0",
                json.dumps([texts]),
                share=0.95,
            )

        return [
            {
                "sample_id": i,
                "file_path": "a",
                "line_no": i + 1,
                "raw_line": make_line() or "",
            }
            for i in range(200)
        ]

    def vector(self):
        centroid_rng = random.Random(self.random.randrange(4))
        embedding = [
            (centroid_rng.gauss(0, 1) + self.random.gauss(0, 0.5)) for _ in range(32)
        ]
        invalid_vectors = [
            [*embedding[1:], invalid_value]
            for invalid_value in (None, float("nan"), float("-inf"))
        ]
        scaled_vectors = [
            [value * factor for value in embedding] for factor in (0, 1e37, 1e-40)
        ]
        return self.mostly(
            embedding,
            None,
            [],
            embedding[:8],
            [1.0] * 32,
            [1.0] * 32,
            *invalid_vectors,
            *scaled_vectors,
            share=0.7,
        )

    def model_outputs(self):
        edge_case_logprobs = [
            None,
            [],
            [None],
            [float("nan")],
            [float("inf")],
            [-1e308, -1e308],
            [1e308, 1e308],
            [-709.7],
            [-710.0],
        ]
        near_overflow_logprobs = [[-709.7]] * 6
        rows = [
            {
                "sample_id": sample_id,
                "question_id": self.mostly(
                    self.random.randrange(40), 0, 0, 999, None, share=0.7
                ),
                "release_no": self.pick(1, 1, 2, 4),
                "scored_at": self.chat_time(),
                **{
                    f"{name}_embedding": self.vector()
                    for name in ("actual", "expected", "context")
                },
                "token_logprobs": self.mostly(
                    [-self.random.random() for _ in range(4)],
                    *edge_case_logprobs,
                    *near_overflow_logprobs,
                    share=0.6,
                ),
                "reviewer_pass": self.pick(True, False, None),
            }
            for sample_id in range(20, 240)
        ]
        return self.random.sample(rows + rows[:25], len(rows) + 25)

    def trace_observations(self):
        def make_observation(observation_id, parent_id):
            usage = self.thing(input=self.pick(5, 2**31 - 1, 2**31), output=3)
            fields = {
                "type": self.pick("GENERATION", "SPAN"),
                "level": self.pick("ERROR", "error"),
                "name": "buscar",
            }
            return {
                "observation_id": observation_id,
                "parent_id": parent_id,
                "trace_id": self.pick("t1", "t1", "t2", "t3", observation_id, "", None),
                "conversation_id": self.mostly(self.conversation(), None),
                "updated_at": START + self.pick(0, 1),
                "started_at": self.mostly(self.chat_time(), None),
                "ended_at": self.mostly(self.chat_time(), None),
                "body": self.body(self.thing(**fields, usage=usage, **{"a.b": "7"})),
            }

        random_graph = [
            make_observation(
                f"o{self.random.randrange(90)}",
                self.pick(f"o{self.random.randrange(100)}", "d0", None),
            )
            for _ in range(200)
        ]
        deep_chain = [
            make_observation(f"d{i}", f"d{i - 1}" if i else None) for i in range(20)
        ]
        orphaned_chain = [make_observation(f"b{i}", f"b{i - 1}") for i in range(6)]
        cyclic_graph = [make_observation(f"r{i}", f"r{(i + 1) % 3}") for i in range(5)]
        return self.log(
            "export_id",
            [
                *random_graph,
                *deep_chain,
                *orphaned_chain,
                *cyclic_graph,
                make_observation("self", "self"),
            ],
        )

    def trace_filters(self):
        generation = ("type", "GENERATION")
        error = ("level", "ERROR")
        filters = [
            [],
            [generation],
            [generation, error],
            [error, error],
            [error, ("level", "error")],
            [("a.b", "7")],
        ]
        filters += [
            [None],
            [generation, (None, "x")],
            [("name", None)],
            [("name", "")],
            [("usage", "{}")],
        ]
        return [
            {
                "filter_id": i,
                "conditions": [
                    condition and {"field_name": condition[0], "wanted": condition[1]}
                    for condition in conditions
                ],
            }
            for i, conditions in enumerate(filters)
        ]
