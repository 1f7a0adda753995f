"""Train/test splitting of labelled rows."""


def split(row_id: str, label: str) -> str:
    """Return SQL that assigns 'unlabelled', 'test' (every fifth id) or 'train', stable as the table grows."""
    return f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN {row_id} % 5 = 0 THEN 'test' ELSE 'train' END"
