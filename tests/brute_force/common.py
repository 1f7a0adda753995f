import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

INVALID_JSON = object()
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def parse(text, parse_float=float):
    def reject(reason):
        raise ValueError(reason)

    def build_object(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject("repeated key")

    try:
        return json.loads(
            text,
            object_pairs_hook=build_object,
            parse_constant=reject,
            parse_float=parse_float,
        )
    except (ValueError, TypeError):
        return INVALID_JSON


def typed_or_none(value, *allowed_types):
    return value if type(value) in allowed_types else None


def member(value, key, *allowed_types):
    field_value = value.get(key) if isinstance(value, dict) else None
    return typed_or_none(field_value, *allowed_types) if allowed_types else field_value


def filter_json_objects(value):
    return [item for item in typed_or_none(value, list) or [] if isinstance(item, dict)]


def blank(text):
    return text is None or not text.strip(WHITESPACE)


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text)


def iso_to_micros(text):
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - EPOCH
    ) // timedelta(microseconds=1)


def micros_to_datetime(micros):
    return EPOCH + timedelta(microseconds=micros)


def ok(status):
    return status is not None and 200 <= status <= 399


def is_retryable(status):
    return status in (None, 429, 500, 502, 503, 504)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate(rows, id_column):
    return list({getattr(row, id_column): row for row in rows}.values())


def newest(rows, key, order):
    return {
        group_key: max(group, key=order)
        for group_key, group in group_by(rows, key).items()
    }


def drop_nulls(values):
    return [value for value in values if value is not None]


def mean(values):
    values = drop_nulls(values)
    return sum(value / len(values) for value in values) if values else None


def quantile(values, probability):
    values = sorted(drop_nulls(values))
    if not values:
        return None
    position = probability * (len(values) - 1)
    low = values[int(position)]
    high = values[min(int(position) + 1, len(values) - 1)]
    return low + (high - low) * (position - int(position))
