import itertools
import math
from collections import Counter

from tests.brute_force.common import (
    blank,
    group_by,
    mean,
    member,
    deduplicate,
    parse,
    drop_nulls,
    quantile,
    words,
)
from tests.brute_force.conversations import answered, concat_replies

FIELDS = ("actual_response", "expected_response", "context")


def is_valid_vector(numbers):
    return bool(numbers) and all(
        number is not None and math.isfinite(number) for number in numbers
    )


def cosine_similarity(left, right):
    if (
        not is_valid_vector(left)
        or not is_valid_vector(right)
        or len(left) != len(right)
    ):
        return None
    if not any(left) or not any(right):
        return 0.0
    return (
        sum(x * y for x, y in zip(left, right)) / math.hypot(*left) / math.hypot(*right)
    )


def perplexity(logprobs):
    try:
        return math.exp(-mean(logprobs)) if is_valid_vector(logprobs) else None
    except OverflowError:
        return None


def compute_sample_scores(actual, expected, context, logprobs):
    components = (
        cosine_similarity(actual, context),
        cosine_similarity(actual, expected),
        perplexity(logprobs),
    )
    return (
        components[1],
        *components,
        None if None in components else sum(components) / 3,
    )


def score_model_outputs(tables):
    for output in deduplicate(tables["model_outputs"], "sample_id"):
        yield output, compute_sample_scores(
            output.actual_embedding,
            output.expected_embedding,
            output.context_embedding,
            output.token_logprobs,
        )


def summary(scores):
    similarities = [row[0] for row in scores]
    index_scores = [row[4] for row in scores]
    stats = (
        mean(similarities),
        quantile(similarities, 0.5),
        mean(index_scores),
        quantile(index_scores, 0.5),
    )
    return len(scores), len(drop_nulls(index_scores)), *stats


def read_eval_samples(tables):
    for line in tables["sample_lines"]:
        parsed = parse(line.raw_line)
        texts = [member(parsed, field, str) for field in FIELDS]
        if None not in texts:
            yield line.sample_id, line.file_path, line.line_no, "valid", *texts
        else:
            status = (
                "blank"
                if blank(line.raw_line)
                else "incomplete" if isinstance(parsed, dict) else "corrupt"
            )
            yield line.sample_id, line.file_path, line.line_no, status, None, None, None


def valid(tables):
    return {row[0]: row[4:] for row in read_eval_samples(tables) if row[3] == "valid"}


def get_question_topics(tables):
    return {
        question.question_id: question.topic for question in tables["test_questions"]
    }


def histogram(text):
    counts = Counter(ord(character) % 32 for character in text)
    return [counts[bucket] for bucket in range(32)]


def score_samples(tables):
    return [
        (output.sample_id, *scores) for output, scores in score_model_outputs(tables)
    ]


def evaluate_samples(tables):
    scores_by_sample = {
        output.sample_id: scores for output, scores in score_model_outputs(tables)
    }
    return [
        summary(
            [scores_by_sample.get(sample_id, [None] * 5) for sample_id in valid(tables)]
        )
    ]


def embed_sample_texts(tables):
    for sample_id, texts in valid(tables).items():
        for field, counts in zip(FIELDS, map(histogram, texts)):
            for dim, count in enumerate(counts):
                yield sample_id, field, dim, count / (math.hypot(*counts) or 1)


def build_eval_samples(tables):
    questions_by_id = {
        question.question_id: question for question in tables["test_questions"]
    }
    for message, replies, _ in answered(tables):
        if (question := questions_by_id.get(message.question_id)) and None not in (
            question.expected_response,
            question.context,
        ):
            yield message.message_id, message.question_id, message.release_no, concat_replies(
                replies
            ), question.expected_response, question.context


def ask_and_score_answers(tables):
    for message_id, _, release, *texts in build_eval_samples(tables):
        logprobs = [-math.log(1 + len(word)) for word in words(texts[0])]
        yield message_id, release, *compute_sample_scores(
            *map(histogram, texts), logprobs
        )


def score_summary_by_release_topic(tables):
    topics = get_question_topics(tables)
    for group_key, rows in group_by(
        score_model_outputs(tables),
        lambda row: (row[0].release_no, topics.get(row[0].question_id)),
    ).items():
        yield *group_key, *summary([scores for _, scores in rows])


def score_regressions(tables):
    scored_outputs = [
        (output, scores[0])
        for output, scores in score_model_outputs(tables)
        if None not in (output.question_id, scores[0])
    ]
    for question_id, rows in group_by(
        scored_outputs, lambda row: row[0].question_id
    ).items():
        rows_by_release = group_by(rows, lambda row: row[0].release_no)
        means = {
            release: mean(score for _, score in release_rows)
            for release, release_rows in rows_by_release.items()
        }
        for previous, current in itertools.pairwise(sorted(means)):
            if round(means[previous] - means[current], 9) > 0.1:
                yield question_id, current, previous, len(
                    rows_by_release[current]
                ), means[previous], means[current]


def worst_answers_per_topic(tables):
    samples = valid(tables)
    topics = get_question_topics(tables)
    scored_outputs = [
        (output, scores[0])
        for output, scores in score_model_outputs(tables)
        if scores[0] is not None and output.sample_id in samples
    ]
    for topic, rows in group_by(
        scored_outputs, lambda row: topics.get(row[0].question_id)
    ).items():
        for rank, (output, score) in enumerate(
            sorted(rows, key=lambda row: (round(row[1], 9), row[0].sample_id))[:10], 1
        ):
            yield topic, rank, output.sample_id, output.release_no, score, *samples[
                output.sample_id
            ][:2]


def answer_token_logprobs(tables):
    samples = valid(tables)
    training_corpus = [words(text) for texts in samples.values() for text in texts[1:]]
    bigram_counts = Counter(
        bigram
        for tokens in training_corpus
        for bigram in itertools.pairwise([None, *tokens])
    )
    prefix_counts = Counter(prefix for prefix, _ in bigram_counts.elements())
    vocab_size = len({word for tokens in training_corpus for word in tokens}) + 1
    for sample_id, (answer, _, _) in samples.items():
        bigrams = itertools.pairwise([None, *words(answer)])
        logprobs = [
            math.log(
                (bigram_counts[bigram] + 1) / (prefix_counts[bigram[0]] + vocab_size)
            )
            for bigram in bigrams
        ]
        yield sample_id, len(logprobs), mean(logprobs), perplexity(logprobs)


def running_scores_stream(tables):
    samples = valid(tables)
    scored_outputs = [
        (output, scores)
        for output, scores in score_model_outputs(tables)
        if output.sample_id in samples
    ]
    for release, rows in group_by(
        scored_outputs, lambda row: row[0].release_no
    ).items():
        sample_count, index_count, mean_similarity, _, mean_index, _ = summary(
            [scores for _, scores in rows]
        )
        yield release, sample_count, index_count, mean_similarity, mean_index, max(
            output.scored_at for output, _ in rows
        )
