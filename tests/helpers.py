import math


def norm(v):
    """A hashable, order-free form of a value, with doubles rounded."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)
