"""Test PII sanitization against reference regexes and hand-computed counts. All names and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_colliding_columns,
)
from vivabench.llm.pii import Detector, PiiSanitizer


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def masked(text, spans):
    segments, offset = [], 0
    for kind, start, end in spans:
        segments += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(segments) + text[offset:]


def get_span_tuples(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_detectors_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = "a@b.c _d@e.f @ . .. - + ( ) 0 7 255 256 000 1.2.3.4 10.0. 4111111111111111 4111-1111 é 👍 ﻿ x".split()
    fragments += [
        " ",
        " ",
        "\n",
        "+1 (555) 010-0000",
        "3056 9309 0259 04",
        "+30569309025904",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)),
    ]
    docs = add_colliding_columns(
        documents(
            spark, [*texts, texts[-1]], [None, *range(1, len(texts)), len(texts) - 1]
        )
    )
    rows = collect_sorted_by_id(PiiSanitizer(threshold=2).sanitize(docs))
    assert len(rows) == len(texts) + 1
    assert {kind for row in rows for kind, _, _ in get_span_tuples(row)} == RULES.keys()
    for row in rows:
        assert get_span_tuples(row) == find_expected_pii_spans(row["text"])
        assert row["sanitized_text"] == masked(
            row["text"] or "", find_expected_pii_spans(row["text"])
        )
    assert_colliding_columns_preserved(rows, "spans")


def test_long_runs_and_many_mentions_avoid_quadratic_runtime(spark):
    texts = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 100_000]
    texts.append(" é ".join(f"10.0.{n // 250}.{n % 250}" for n in range(10_000)))
    actual = [
        get_span_tuples(row)
        for row in collect_sorted_by_id(
            PiiSanitizer().sanitize(documents(spark, texts))
        )
    ]
    assert actual == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        find_expected_pii_spans(texts[-1]),
    ]


def test_quasi_identifiers_are_generalized_or_redacted(spark, as_if_large):
    rng, padding = random.Random(0), " and" * 40
    texts = [
        "Write to Zuzanna Marlowe at zm@example.org and wait.",
        "ZM@example.org is what ZUZANNA Marlowe reads and answers.",
        f"Marlowe, Zuzanna: zm@example.org{padding} Zuzanna again.",
        *["Quibbleton copied this from 10.1.2.3 today."] * 3,
        *(f"The market and {generate_text(rng, 8)}" for _ in range(100)),
        "Zuzanna without any address.",
    ]
    rows = collect_sorted_by_id(PiiSanitizer().sanitize(documents(spark, texts)))
    assert [row["sanitized_text"] for row in rows] == [
        "Write to [TERM] mar… at [EMAIL] and wait.",
        "[EMAIL] is what [TERM] mar… reads and answers.",
        f"mar…, [TERM]: [EMAIL]{padding} [TERM] again.",
        *["Quibbleton copied this from [IP] today."] * 3,
        *texts[6:],
    ]
    assert get_span_tuples(rows[0]) == [
        ("term", 9, 16),
        ("term", 17, 24),
        ("email", 28, 42),
    ]

    # The first name occurs in 4 of 107 documents, and near the email address in all 3 that contain it.
    # Its normalized PMI is ln(107 / 4) / ln(107 / 3), just below 0.92.
    high_threshold_rows = collect_sorted_by_id(
        PiiSanitizer(threshold=0.92).sanitize(documents(spark, texts))
    )
    assert (
        high_threshold_rows[0]["sanitized_text"]
        == "Write to Zuzanna mar… at [EMAIL] and wait."
    )


def find_revealing_spans(texts, sanitizer):
    """For each text, yield the (start, end, replacement) spans of terms that could re-identify one of its entities."""
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    parsed_docs = []
    for doc_id, text in enumerate(texts):
        mentions, masked_text = [
            (text[start:end].lower(), start, end)
            for _, start, end in find_expected_pii_spans(text)
        ], text.lower()
        for _, start, end in mentions:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        terms = list(re.finditer(r"[^\W_]+", masked_text))
        for entity, start, end in mentions:
            context = tuple(
                t[0]
                for t in terms
                if start - sanitizer.reach <= t.start()
                and t.end() <= end + sanitizer.reach
            )
            for term in context:
                cooccurrences[term, entity].append((doc_id, context))
        term_doc_freq.update({term[0] for term in terms})
        entity_doc_freq.update(entities := {entity for entity, _, _ in mentions})
        parsed_docs.append((terms, entities))

    has_safe_stem = {}
    for (term, entity), occurrences in cooccurrences.items():
        joint_doc_freq, num_contexts = (
            len(set(column)) for column in zip(*occurrences)
        )
        pmi_threshold = (
            sanitizer.threshold * math.log(len(texts) / entity_doc_freq[entity]) - 1e-9
        )
        pmi = math.log(
            joint_doc_freq * len(texts) / term_doc_freq[term] / entity_doc_freq[entity]
        )
        if (
            min(joint_doc_freq, num_contexts) >= sanitizer.min_contexts
            and pmi >= pmi_threshold
        ):
            stem_doc_freq = max(
                count
                for other_term, count in term_doc_freq.items()
                if other_term[:3] == term[:3]
            )
            has_safe_stem[term, entity] = (
                len(term) > 3 and math.log(len(texts) / stem_doc_freq) < pmi_threshold
            )
    for terms, entities in parsed_docs:
        stem_checks = [
            (
                t,
                [
                    has_safe_stem[t[0], e]
                    for e in entities
                    if (t[0], e) in has_safe_stem
                ],
            )
            for t in terms
        ]
        yield [
            (*t.span(), f"{t[0][:3]}…" if all(safe_flags) else "[TERM]")
            for t, safe_flags in stem_checks
            if safe_flags
        ]


def test_quasi_identifier_spans_match_reference_on_random_corpus(spark):
    rng = random.Random(0)
    texts = []
    sanitizer = PiiSanitizer(threshold=0.6, reach=25)
    for _ in range(300):
        words = generate_text(rng, rng.randrange(3, 25)).split(" ")
        for person in rng.sample(range(12), rng.choice([0, 0, 1, 2])):
            name = f"{['Sen', 'Qx', 'Pol'][person % 3]}{'abcdefghijkl'[person]}son"
            mention = rng.choice(
                [f"{name} p{person}@example.org", f"{name}, 10.0.0.{person % 7}", name]
            )
            words.insert(rng.randrange(len(words)), mention)
        texts += [" ".join(words)] * rng.choice([1, 1, 1, 3])
    rows = collect_sorted_by_id(sanitizer.sanitize(documents(spark, texts)))
    expected = list(find_revealing_spans(texts, sanitizer))
    assert [
        [tuple(span.values())[1:] for span in row["spans"] if span["kind"] == "term"]
        for row in rows
    ] == expected
    assert {"[TERM]", "sen…"} <= {
        replacement for spans in expected for _, _, replacement in spans
    }


def test_masks_listed_names_and_keeps_context_of_entity_in_every_document(spark):
    sanitizer = PiiSanitizer([Detector.of_names("name", ["Ana", "Ana Ruíz", "A.B."])])
    rows = collect_sorted_by_id(
        sanitizer.sanitize(
            documents(spark, ["so ANA RUÍZ, no banana", "so Ana or A.B. or AxBx"])
        )
    )
    assert [row["sanitized_text"] for row in rows] == [
        "so [NAME], no banana",
        "so [NAME] or [NAME] or AxBx",
    ]


def test_empty_table(spark):
    assert PiiSanitizer().sanitize(documents(spark, [])).collect() == []
