"""Redact PII and the terms that could re-identify it. No Python code runs on the executors.

Detectors find the protected entities. Masking an address is not enough if a rare name co-occurs with it throughout the
corpus. Following Sánchez and Batet ("C-sanitized", 2016), disclosure risk is estimated per (term, entity) pair:

    disclosure = PMI(entity; term) / IC(entity),    IC(entity) = -log P(entity)

The score is 0 for a term independent of the entity and 1 for a term that never occurs without it. Probabilities are
relative document frequencies, and a term co-occurs with an entity when it appears near one of its mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.sql import with_pushdown_barrier, let, listed, literal
from vivabench.llm.documents import TEXT, pack_rows, sparing_disk, unpack_rows
from vivabench.llm.spans import matches, replace_spans, text_slice, with_text_slicing
from vivabench.operators.grouping import summarize
from vivabench.operators.semi_join import BloomFilter
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize, materialize_with_metrics, together

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SUM = """aggregate(transform(split(reverse(digits), ''), (digit, at) -> INT(digit) * (1 + at % 2)), 0,
    (total, addend) -> total + IF(addend > 9, addend - 9, addend))"""


@dataclass(frozen=True)
class Detector:
    """Detects one type of protected entity using a Java regex and SQL expressions over each match's ``span.value``.

    Matches that fail the ``valid`` predicate are dropped. Matches with the same ``identity`` refer to the same entity.
    Texts that do not contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    valid: str = "true"
    identity: str = "lower(span.value)"
    needs: str = ""

    @classmethod
    def of_names(cls, kind: str, names: Iterable[str]) -> Detector:
        """Create a detector that matches the given names as whole words, ignoring case."""
        alternatives = (
            "|".join(
                re.escape(name)
                for name in sorted(filter(None, names), key=len, reverse=True)
            )
            or "(?!)"
        )
        return cls(
            kind,
            f"(?iu)(?<![{_TERM_CHARACTERS}])(?:{alternatives})(?![{_TERM_CHARACTERS}])",
        )


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and stack usage constant.
EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    needs="@",
)
IP = Detector(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
)
CARD = Detector(
    "card",
    r"[0-9](?:[ -]?[0-9]){13,}+",
    let("digits", _DIGITS, f"length(digits) <= 19 AND {_LUHN_SUM} % 10 = 0"),
    _DIGITS,
)
PHONE = Detector(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    f"length({_DIGITS}) BETWEEN 10 AND 15",
    _DIGITS,
    needs="+",
)
DETECTORS = (EMAIL, IP, CARD, PHONE)


@dataclass(frozen=True)
class PiiSanitizer:
    """Redacts detected entities and the terms that reveal them.

    A term reveals an entity if its disclosure score reaches ``threshold`` and it occurs within ``reach`` code points of
    the entity in at least ``min_contexts`` distinct contexts. Duplicate passages count as one context.

    In documents that mention the entity, the term is generalised to its first ``stem_length`` characters if that stem
    is too common to reach the threshold, and fully redacted otherwise. Documents without mentions are unchanged.
    """

    detectors: Sequence[Detector] = DETECTORS
    threshold: float = 0.8
    min_contexts: int = 2
    reach: int = 100
    stem_length: int = 3

    def sanitize(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` and ``sanitized_text`` columns, computing disclosure scores from ``docs`` itself.

        Each span has a ``kind`` (a detector's kind or 'term'), ``start`` and ``end`` offsets in code points, and a
        ``replacement``. Spans are sorted by start, then by detector, and spans from different detectors may overlap.
        Null text is treated as empty and has no spans. Duplicate rows are counted separately and get identical results.
        """
        rows = pack_rows(
            docs, f"make_valid_utf8({TEXT}) AS text", "spark_partition_id() AS task"
        )
        rows = rows.selectExpr(
            "*", f"{with_pushdown_barrier(self._mentions)} AS mentions"
        )
        pii_rows = rows.filter("size(mentions) > 0").selectExpr(
            "*", "sha2(text, 256) AS text_key"
        )
        with sparing_disk(docs):
            masked_docs = materialize(
                pii_rows.selectExpr("text_key", "mentions", f"{_MASKED_TEXT} AS masked")
            )
            edits = materialize(
                self._edits(
                    masked_docs, self._revealing_terms(rows, masked_docs, docs.count())
                )
            )

        pii_rows = salted_join(
            pii_rows,
            edits,
            ["text_key"],
            "left",
            spread_by=["task"],
            census=masked_docs,
            wide=True,
        )
        rows = pii_rows.unionByName(
            rows.filter("size(mentions) = 0"), allowMissingColumns=True
        )
        rows = rows.selectExpr(
            "row", "text", f"{with_pushdown_barrier(self._all_spans)} AS spans"
        )
        return unpack_rows(
            rows,
            spans="spans",
            sanitized_text=replace_spans("text", "spans", "span.replacement"),
        )

    @property
    def _mentions(self) -> str:
        """SQL expression for the detected spans. Entities are hashed so they are never materialized in plaintext."""

        def build_mentions_expr(rank: int, detector: Detector) -> str:
            kind = literal(detector.kind)
            is_valid = f"span -> {detector.valid}"
            entity_hash = f"xxhash64({kind}, {detector.identity})"
            mention = f"span -> struct(span.start, {rank} AS rank, span.end, {kind} AS kind, {entity_hash} AS entity)"
            spans = f"transform(filter({matches('text', literal(detector.pattern))}, {is_valid}), {mention})"
            return f"IF(contains(text, {literal(detector.needs)}), {spans}, array())"

        return f"sort_array(concat({listed(build_mentions_expr(*item) for item in enumerate(self.detectors))}))"

    def _revealing_terms(
        self, rows: DataFrame, masked_docs: DataFrame, n_docs: int
    ) -> DataFrame:
        """Return each revealing (``term``, ``entity``) pair and whether the term's stem is safe to keep.

        Frequencies among documents with mentions are lower bounds on corpus frequencies. They already show that most
        terms are too common to reveal an entity and most stems are safe, so only the rest are counted corpus-wide.
        """
        pmi_limit = f"{self.threshold}D * ln({n_docs} / with_entity) - 1e-9"
        stem = f"left(term, {self.stem_length})"

        def filter_revealing(pairs: DataFrame, term_counts: DataFrame) -> DataFrame:
            # An entity mentioned in every document has zero information content, so no term can reveal it.
            reveals = f"with_entity < {n_docs} AND ln(together / with_term * {n_docs} / with_entity) >= {pmi_limit}"
            revealing = salted_join(
                pairs, term_counts, ["term"], spread_by=["entity"], census=pair_counts
            ).filter(reveals)
            # A stem is at least as frequent as its most frequent term, and its information content bounds its PMI.
            stem_counts = summarize(
                term_counts, [f"{stem} AS stem"], with_stem="max(with_term)"
            )
            is_safe = f"has_safe_stem OR stem <> term AND ln({n_docs} / with_stem) < {pmi_limit} AS has_safe_stem"
            revealing = salted_join(
                revealing,
                stem_counts,
                ["stem"],
                spread_by=["term", "entity"],
                census=pair_counts,
            )
            return revealing.selectExpr(
                "* EXCEPT (with_term, with_stem, has_safe_stem)", is_safe
            )

        pii_doc_terms = masked_docs.selectExpr(
            f"explode(array_distinct({_terms('masked')})) AS term"
        )
        pair_counts, pii_doc_terms = together(
            rows.sparkSession,
            lambda: self._co_occurrences(masked_docs).selectExpr(
                "*", f"{stem} AS stem", "false AS has_safe_stem"
            ),
            lambda: materialize(
                summarize(pii_doc_terms, ["term"], with_term="count(*)")
            ),
        )
        entities = masked_docs.selectExpr(
            "explode(array_distinct(mentions.entity)) AS entity"
        )
        entities = summarize(entities, ["entity"], with_entity="count(*)")
        candidates = filter_revealing(
            salted_join(pair_counts, entities, ["entity"], spread_by=["term"]),
            pii_doc_terms,
        )
        candidates, metrics = materialize_with_metrics(candidates, pairs="1")

        patterns = candidates.selectExpr(
            f"IF(has_safe_stem OR stem = term, term, {stem} || '*') AS pattern"
        )
        occurrences = rows.selectExpr(
            f"explode(array_distinct({_terms(_MASKED_TEXT)})) AS term"
        )
        occurrences = occurrences.selectExpr(
            "term", f"explode(array(term, {stem} || '*')) AS pattern"
        )
        occurrences = BloomFilter.of(patterns, "pattern", metrics["pairs"]).apply(
            occurrences
        )
        term_counts = summarize(
            occurrences,
            ["term"],
            with_term="greatest(count_if(pattern = term), count_if(pattern <> term))",
        )
        return filter_revealing(candidates, materialize(term_counts)).select(
            "term", "entity", "has_safe_stem"
        )

    def _co_occurrences(self, masked_docs: DataFrame) -> DataFrame:
        """Count documents per co-occurring (``term``, ``entity``) pair, keeping pairs that meet ``min_contexts``."""
        # A window may truncate its first and last terms, so both are dropped. Padding makes that safe at text edges.
        padded = f"concat(space({self.reach + 1}), masked, space({self.reach + 1}))"
        window_terms = _terms(
            text_slice("mention.start", f"mention.end + {2 * self.reach + 2}")
        )
        inner_terms = let("terms", window_terms, "slice(terms, 2, size(terms) - 2)")
        contexts = with_text_slicing(
            padded,
            f"transform(mentions, mention -> struct(mention.entity, {inner_terms} AS terms))",
        )
        doc_contexts = masked_docs.selectExpr(
            "monotonically_increasing_id() AS document", f"{contexts} AS contexts"
        )
        context_terms = materialize(
            doc_contexts.selectExpr("document", "inline(contexts)")
        )
        context_terms = context_terms.selectExpr(
            "document", "entity", "xxhash64(terms) AS context", "explode(terms) AS term"
        )
        aggregations = {
            "together": "count(DISTINCT document)",
            "contexts": "count(DISTINCT context)",
        }
        pair_counts = summarize(context_terms, ["term", "entity"], **aggregations)
        return materialize(
            pair_counts.filter(f"least(together, contexts) >= {self.min_contexts}")
        )

    def _edits(self, masked_docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
        """For each ``text_key``, build a map from the terms that reveal one of its entities to their replacements."""
        revealing_terms = materialize(revealing_terms)
        terms = masked_docs.selectExpr(
            "text_key", f"explode(array_distinct({_terms('masked')})) AS term"
        )
        entities = masked_docs.selectExpr(
            "text_key", "explode(mentions.entity) AS entity"
        ).distinct()
        candidates = salted_join(
            terms, revealing_terms, ["term"], spread_by=["text_key"]
        ).distinct()
        matched = candidates.join(entities, ["text_key", "entity"], "left_semi")
        replacement = f"IF(bool_and(has_safe_stem), concat(left(term, {self.stem_length}), '…'), '[TERM]')"
        matched = summarize(matched, ["text_key", "term"], replacement=replacement)
        return summarize(
            matched,
            ["text_key"],
            replacements="map_from_entries(collect_list(struct(term, replacement)))",
        )

    @property
    def _all_spans(self) -> str:
        placeholder = "concat('[', upper(m.kind), ']') AS edit"
        mention_spans = f"transform(mentions, m -> struct(m.start, m.rank, m.end, m.kind, {placeholder}))"
        edit = f"try_element_at(replacements, {_casefold('t.value')}) AS edit"
        term_spans = matches(_MASKED_TEXT, literal(f"[{_TERM_CHARACTERS}]+"))
        rank = len(self.detectors)
        term_spans = f"transform({term_spans}, t -> struct(t.start, {rank} AS rank, t.end, 'term' AS kind, {edit}))"
        term_spans = f"IF(replacements IS NULL, array(), filter({term_spans}, t -> t.edit IS NOT NULL))"
        sorted_spans = f"sort_array(concat({mention_spans}, {term_spans}))"
        return f"transform({sorted_spans}, span -> struct(span.kind, span.start, span.end, span.edit AS replacement))"


# The text with each mention replaced by spaces, which preserves all other offsets.
_MASKED_TEXT = replace_spans(
    "text", "mentions", "space(span.end - greatest(span.start, covered))"
)


def _casefold(text: str) -> str:
    # Normalise the Greek final sigma, since lowercasing a sigma depends on the characters that follow it.
    return f"replace(lower({text}), 'ς', 'σ')"


def _terms(text: str) -> str:
    """Return SQL that splits text into case-folded terms. A leading or trailing separator yields an empty term."""
    return f"split({_casefold(text)}, {literal(f'[^{_TERM_CHARACTERS}]+')})"
