"""Order-insensitive comparison of result rows."""


def rows_of(df, order=None):
    """Rows as sorted tuples (None sorts first) for order-insensitive checks."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))
