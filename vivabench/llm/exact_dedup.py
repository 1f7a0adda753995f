"""Exact deduplication that handles hash collisions and skew from large duplicate groups. No Python runs on executors."""

from functools import partial

from pyspark.sql import DataFrame

from vivabench.llm.documents import TEXT, filter_marked_documents, sparing_disk
from vivabench.llm.sieve import bloom_filtered_join
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize, materialize_with_metrics

NUM_SALTS = 256


def mark_exact_duplicates(
    docs: DataFrame,
    normalized: str = TEXT,
    salts: int = NUM_SALTS,
    digest_bits: int = 64,
) -> DataFrame:
    """Mark exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are duplicates if the SQL expression ``normalized`` evaluates to the same bytes, and the largest ``doc_id`` in
    each group is kept. Null and empty texts are equal. Null ids have the lowest priority. Repeated rows all count toward
    ``group_size`` and get the same ``kept`` flag. Lowering ``digest_bits`` slows the job but never changes the result.
    """
    text_expr = f"coalesce({normalized}, '')"
    digest_expr = (
        f"shiftrightunsigned(xxhash64({text_expr}), {64 - digest_bits}) AS digest"
    )
    rows = docs.selectExpr(
        "doc_id",
        digest_expr,
        f"sha2({text_expr}, 256) AS text_sha256",
        f"{text_expr} AS text",
    )
    with sparing_disk(docs):
        digests = materialize(rows.drop("text"))
        # A text with a unique digest has no duplicates, so only texts with repeated digests need to be compared.
        repeated_digests = materialize(
            summarize(digests, ["digest"], uses="count(*)")
            .filter("uses > 1")
            .select("digest")
        )
        candidates = bloom_filtered_join(
            rows,
            repeated_digests,
            "digest",
            "left_semi",
            spread_by=["doc_id"],
            census=digests,
        )
        groups, metrics = materialize_with_metrics(
            _aggregate_by_text(candidates, salts), collisions="text IS NOT NULL"
        )

    # Where there is no hash collision, the digest alone is a sufficient join key to find a row's group.
    skew_join = partial(salted_join, spread_by=["doc_id"])
    marked = skew_join(
        digests, groups.filter("text IS NULL").drop("text"), ["digest"], "left"
    )
    if metrics["collisions"]:
        colliding_groups = groups.filter("text IS NOT NULL")
        colliding_digests = colliding_groups.select("digest")
        colliding_rows = bloom_filtered_join(
            rows,
            colliding_digests,
            "digest",
            "left_semi",
            spread_by=["doc_id"],
            census=digests,
        )
        marked = skew_join(
            marked, colliding_digests, ["digest"], "left_anti", census=digests
        )
        marked = marked.unionByName(
            skew_join(
                materialize(colliding_rows), colliding_groups, ["digest", "text"]
            ).drop("text")
        )
    return marked.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, normalized: str = TEXT) -> DataFrame:
    """Return exactly one row per distinct text, keeping the one with the largest ``doc_id``. Columns are unchanged."""
    return filter_marked_documents(
        docs, mark_exact_duplicates(docs, normalized), f"coalesce({normalized}, '')"
    )


def _aggregate_by_text(rows: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text in three stages, each grouping by both the digest and the full text.

    Each task first performs a map-side partial aggregation. The partial results are then merged per salt, and the final
    stage merges at most ``salts`` rows per text. The returned ``text`` is null unless its digest collides with that of
    a different text.
    """
    salted = rows.selectExpr(
        "digest", "text", "doc_id", f"spark_partition_id() % {salts} AS salt"
    )
    per_salt = summarize(
        salted, ["digest", "salt", "text"], keep_id="max(doc_id)", group_size="count(*)"
    )
    by_digest = per_salt.repartition("digest")
    groups = summarize(
        by_digest,
        ["digest", "text"],
        keep_id="max(keep_id)",
        group_size="sum(group_size)",
    )
    return groups.selectExpr(
        "digest",
        "keep_id",
        "group_size",
        "IF(count(*) OVER (PARTITION BY digest) > 1, text, NULL) AS text",
    )
