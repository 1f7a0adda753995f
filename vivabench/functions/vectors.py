"""Double-precision arithmetic on array columns. An undefined result is null, never NaN or infinite."""


def dot(left: str, right: str) -> str:
    """Compute the dot product; null if the dimensions differ or an element is null."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> DOUBLE(x) * y), 0D, (total, x) -> total + x)"


def norm(vector: str) -> str:
    """Compute the L2 norm; null if the vector is empty or contains a null or non-finite value."""
    return f"""IF(array_size({vector}) > 0,
        aggregate({vector}, 0D, (total, x) -> total + DOUBLE(x) * x,
            total -> IF(total < DOUBLE('Infinity'), sqrt(total), NULL)), NULL)"""


def cosine_similarity(left: str, right: str, left_norm: str | None = None) -> str:
    """Compute cosine similarity; 0 if either vector is all zeros, null if either is invalid or the dimensions differ.

    Pass ``left_norm`` to reuse a precomputed norm of the left vector.
    """
    # A zero vector has a zero dot product, so any positive divisor avoids division by zero and yields the expected 0.
    min_positive_double = "4.9E-324D"
    return f"({dot(left, right)} / ({left_norm or norm(left)} * {norm(right)} + {min_positive_double}))"


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> DOUBLE(x) - y), 0D, (total, x) -> total + x * x)"


def array_mean(array_expr: str) -> str:
    """Compute the mean of an array; null if it is empty or contains a null or non-finite value."""
    return f"""IF(array_size({array_expr}) > 0,
        aggregate({array_expr}, 0D, (total, x) -> total + {scale_down("x")},
            total -> IF(abs(total) < DOUBLE('Infinity'), {scale_up(f"total / array_size({array_expr})")}, NULL)), NULL)"""


def perplexity(mean_logprob: str) -> str:
    """Compute perplexity as ``exp(-mean_logprob)``; null on overflow."""
    return f"nullif(exp(-{mean_logprob}), DOUBLE('Infinity'))"


def scale_down(value: str) -> str:
    """Divide a value by 2^64 so that sums cannot overflow. Scaling by a power of two preserves precision."""
    return f"({value} * pow(2, -64))"


def scale_up(value: str) -> str:
    """Multiply a value by 2^64 to undo ``scale_down``."""
    return f"(({value}) * pow(2, 64))"


def overflow_safe_mean(column: str) -> str:
    """Compute ``avg`` without overflowing on values near the maximum double, which perplexities can reach."""
    return scale_up(f"avg({scale_down(column)})")
