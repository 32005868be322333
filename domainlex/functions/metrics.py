"""Classification metric expressions over confusion counts.

Every ratio uses ``try_divide``: a zero denominator or a null operand gives
null instead of failing the job (ANSI mode raises on division by zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def recall(tp="tp", fn="fn") -> Column:
    return ratio(F.col(tp), F.col(tp) + F.col(fn))


def precision(tp="tp", fp="fp") -> Column:
    return ratio(F.col(tp), F.col(tp) + F.col(fp))


def accuracy(tp="tp", tn="tn", fp="fp", fn="fn") -> Column:
    return ratio(F.col(tp) + F.col(tn), F.col(tp) + F.col(tn) + F.col(fp) + F.col(fn))


def f1(precision_col="precision", recall_col="recall") -> Column:
    p, r = F.col(precision_col), F.col(recall_col)
    return F.try_divide(2.0 * p * r, p + r)


def with_metrics(counts):
    """Add recall, precision, accuracy and f1 to a frame with tp, tn, fp, fn."""
    return (counts
            .withColumn("recall", recall())
            .withColumn("precision", precision())
            .withColumn("accuracy", accuracy())
            .withColumn("f1", f1()))


def confusion_aggregates(target="target", pred="pred") -> list[Column]:
    """tp, tn, fp, fn as conditional counts, for one ``agg`` call."""
    t, p = F.col(target), F.col(pred)
    return [
        F.count_if(t & p).alias("tp"),
        F.count_if(~t & ~p).alias("tn"),
        F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"),
    ]


def association(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Likelihood ratio statistic of the table ``(a, b), (c, d)``: 2 * sum of O * ln(O / E); empty cells add 0."""
    total = a + b + c + d
    cells = [(a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)]
    return 2 * sum((F.when(o > 0, o * F.ln(o.cast("double") * total / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells), F.lit(0.0))
