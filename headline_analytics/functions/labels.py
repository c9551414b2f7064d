"""Sentiment label codes and the class decision from scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names in class-index order: 0 negative, 1 neutral, 2 positive.
CLASS_NAMES = ["negative", "neutral", "positive"]

# Polarity of each class name: negative -1, neutral 0, positive 1.
POLARITY = {"negative": -1, "neutral": 0, "positive": 1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def name_to_index(name: Column | str) -> Column:
    """Class name to class index (0, 1, 2); unknown names give null."""
    return F.try_element_at(_literal_map({n: i for i, n in enumerate(CLASS_NAMES)}), _col(name))


def name_to_polarity(name: Column | str) -> Column:
    """Class name to polarity (-1, 0, 1); unknown names give null."""
    return F.try_element_at(_literal_map(POLARITY), _col(name))


def index_to_name(index: Column | str) -> Column:
    """Class index (0, 1, 2) to class name; anything else gives null."""
    return F.try_element_at(_literal_map(dict(enumerate(CLASS_NAMES))), _col(index).cast("int"))


def softmax(scores: Column | str, size: int | None = None) -> Column:
    """Softmax of an array of class scores, computed without overflow.

    The largest score is subtracted before exponentiating, so scores such as
    ``[1000, 0, 1001]`` stay finite.  A null array gives null.  When every
    array is known to hold ``size`` scores, the softmax is built from plain
    element expressions, which compile into the generated code of the stage
    instead of running as interpreted lambdas.  They are repeated for every
    class, so they are kept short: the JVM never compiles a method of more
    than 8,000 bytes, and a stage with one runs several times slower.
    """
    s = _col(scores)
    top = F.array_max(s)
    if size is not None:
        exps = [F.exp(F.element_at(s, i + 1) - top) for i in range(size)]
        total = sum(exps[1:], exps[0])
        return F.when(s.isNotNull(), F.array(*[e / total for e in exps]))
    exps = F.transform(s, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def argmax_index(values: Column | str) -> Column:
    """Index of the largest value, the lowest index on ties; null for a null array."""
    v = _col(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")
