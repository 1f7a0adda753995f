"""Test row-level rules on hand-picked and fuzzed values. All inputs are synthetic."""

import json
import math
import random

import pytest

from tests.brute_force.common import INVALID_JSON, iso_to_micros, parse
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.odd_tables import EDGE_CASE_JSON, TEXTS, TIMES
from vivabench.functions import payloads
from vivabench.functions.json_values import DOCUMENT, IS_JSON, Json, parse_json
from vivabench.functions.sql import array_literal
from vivabench.functions.text import escape_json_string
from vivabench.functions.times import parse_iso_timestamp
from vivabench.operators.scores import score, summarize_scores
from vivabench.plans.lookups import AS_OF


def damaged(texts, alphabet, count):
    rng = random.Random(0)
    for text in rng.choices([text for text in texts if isinstance(text, str)], k=count):
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        yield (text,)


def test_json_validation_matches_strict_parser(spark):
    texts = list(damaged(EDGE_CASE_JSON, '{}[]",:\\ \n0-.eE/u\x00', 5000))
    actual_df = parse_json(frame(spark, texts, "text STRING"), "text").selectExpr(
        "text", IS_JSON
    )
    assert_same_rows(
        actual_df, [(text, parse(text) is not INVALID_JSON) for (text,) in texts]
    )


@pytest.mark.usefixtures("as_if_large")
def test_iso_timestamp_parsing_matches_strict_parser(spark):
    texts = list(damaged(TIMES, "0123569:-+TZ. ", 5000))
    actual_df = frame(spark, texts, "text STRING").selectExpr(
        "text", parse_iso_timestamp("text")
    )
    assert_same_rows(actual_df, [(text, iso_to_micros(text)) for (text,) in texts])


def test_text_round_trips_through_sql_literals_and_json_escaping(spark):
    actual = to_tuples(
        spark.sql(f"SELECT explode({array_literal(TEXTS)}) AS text").selectExpr(
            "text", escape_json_string("text")
        )
    )
    assert (
        [text for text, _ in actual]
        == [json.loads(f'"{escaped}"') for _, escaped in actual]
        == TEXTS
    )


RULES = {
    "real data": (
        payloads.has_data(DOCUMENT),
        {
            "0": False,
            "7": True,
            '" \\t"': False,
            '"{bad"': False,
            '" {\\"a\\":1}"': True,
            "[1,2]": False,
            '[{},{"a":1}]': True,
            '[[{"a":1}]]': False,
            '{"a":null,"b":" ","c":[],"d":{}}': False,
            '{"a":false}': True,
            '{"a":"[]"}': True,
            '{"a":{"b":null}}': True,
        },
    ),
    "recognitions": (
        payloads.count_recognised_subjects(DOCUMENT),
        {
            '{"asignaturas":[{"reconocimientos":[1]},{"reconocimientos":null},{}]}': 2,
            '{"asignaturas":[{"Reconocimientos":[1]},"reconocimientos"]}': 0,
            '{"asignaturas":null}': 0,
        },
    ),
    "sittings": (
        payloads.count_subjects_with_sitting(DOCUMENT, ["A", "B"]),
        {
            '{"asignaturas":[{"numeroMatriculas":1,"convocatorias":[{"anyoAcademico":"A"},{"anyoAcademico":"B"}]}]}': 1,
            '{"asignaturas":[{"numeroMatriculas":"1","convocatorias":[{"anyoAcademico":"A"}]}]}': 0,
            '{"asignaturas":[{"numeroMatriculas":2,"convocatorias":[{"anyoAcademico":"C"}]}]}': 0,
        },
    ),
    "running courses": (
        payloads.running_courses(DOCUMENT, AS_OF),
        {
            '[{"C_dtFinCurso":"2026-01-01T00:00:00"},{"C_dtFinCurso":"2026-01-01T01:00:00+02:00"}]': 1,
            '[{"C_dtFinCurso":"2026-06-01"},[{"C_dtFinCurso":"2027-01-01T00:00:00Z"}],4]': 2,
            '{"C_dtFinCurso":"2030-01-01T00:00:00"}': 0,
        },
    ),
    "first plan": (
        payloads.id_to_json(Json(payloads.extract_first_plan(DOCUMENT))),
        {
            '{"expedientes":[{"idRefPlan":"5"},{"idRefPlan":"6"}]}': '"5"',
            '{"expedientes":[{"idRefPlan":null},{"idRefPlan":"6"}]}': "null",
            '{"expedientes":[{"idRefPlan":0},{"idRefPlan":6}]}': "0",
            '{"expedientes":[{"idRefPlan":0}]}': "null",
        },
    ),
}


@pytest.mark.parametrize("name", RULES)
def test_payload_rule(spark, name):
    rule, expected = RULES[name]
    bodies_df = frame(spark, [(body,) for body in expected], "body STRING")
    assert (
        dict(to_tuples(parse_json(bodies_df, "body").selectExpr("body", rule)))
        == expected
    )


def test_scores_and_summary_match_hand_computed_values(spark):
    embeddings = {
        "actual_embedding": [1, 0],
        "expected_embedding": [5, 0],
        "context_embedding": [0, 1],
    }
    rows = [
        {"sample_id": n, **embeddings, "token_logprobs": [-math.log(n)] * 2}
        for n in (2, 5, 11, 29)
    ]
    scores_df = score(frame(spark, rows, "model_outputs"))
    assert_same_rows(
        scores_df, [(n, 1.0, 0.0, 1.0, float(n), (n + 1) / 3) for n in (2, 5, 11, 29)]
    )
    assert_same_rows(summarize_scores(scores_df), [(4, 4, 1.0, 1.0, 4.25, 3.0)])
