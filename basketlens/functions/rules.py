"""Value rules of the loyalty data model and the segment vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns (Java regex; \A and \z so a trailing newline fails).
# A name is one capital and at least one lower-case letter of one alphabet:
# Cyrillic capitals U+0410..U+042F (Ё excluded) with а-я or ё, or Latin A-Z with a-z.
NAME_PATTERN = r"\A(?:[А-Я][а-яё]+|[A-Z][a-z]+)\z"
# Compound names: several such parts of one alphabet, here with Ё too, joined by single spaces or hyphens.
COMPOUND_NAME_PATTERN = r"\A(?:[А-ЯЁ][а-яё]+(?:[ \-][А-ЯЁ][а-яё]+)*|[A-Z][a-z]+(?:[ \-][A-Z][a-z]+)*)\z"
# local@domain: the domain is one or more labels separated by single dots, the
# last label two or more letters.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)*[A-Za-z]{2,}\z"
# +7 and exactly ten ASCII digits.
PHONE_PATTERN = r"\A\+7[0-9]{10}\z"


def is_valid_name(c: Column, compound: bool = False) -> Column:
    return c.rlike(COMPOUND_NAME_PATTERN if compound else NAME_PATTERN)


def is_valid_email(c: Column) -> Column:
    return c.rlike(EMAIL_PATTERN)


def is_valid_phone(c: Column) -> Column:
    return c.rlike(PHONE_PATTERN)


# Segment labels in order 0, 1, 2 of the segment-number arithmetic.
CHECK_LABELS = ("Low", "Medium", "High")
FREQUENCY_LABELS = ("Rarely", "Occasionally", "Often")
CHURN_LABELS = ("Low", "Medium", "High")

# The labels of each profile column in Russian, for mailings.
RUSSIAN_LABELS = {
    "customer_average_check_segment": {"High": "Высокий", "Medium": "Средний", "Low": "Низкий"},
    "customer_frequency_segment": {"Often": "Часто", "Occasionally": "Средне", "Rarely": "Редко"},
    "customer_churn_segment": {"High": "Высокая", "Medium": "Средняя", "Low": "Низкая"},
}

# Rank cut-offs: the top tenth and the next quarter of customers.
TOP_SHARE_NUM, TOP_SHARE_DEN = 10, 1          # 10 * rank <= N
MIDDLE_SHARE_NUM, MIDDLE_SHARE_DEN = 100, 35  # 100 * rank <= 35 * N
# Churn-rate thresholds between Low/Medium and Medium/High.
CHURN_LOW_MAX = 2.0
CHURN_MEDIUM_MAX = 5.0


def rank_label(rank: Column, total: Column, labels: tuple[str, str, str]) -> Column:
    """Label by rank: best tenth ``labels[2]``, next quarter ``labels[1]``, rest ``labels[0]``."""
    return (F.when(rank * TOP_SHARE_NUM <= total * TOP_SHARE_DEN, F.lit(labels[2]))
            .when(rank * MIDDLE_SHARE_NUM <= total * MIDDLE_SHARE_DEN, F.lit(labels[1]))
            .otherwise(F.lit(labels[0])))


def churn_label(rate: Column) -> Column:
    return (F.when(rate.isNull(), F.lit(None).cast("string"))
            .when(rate <= CHURN_LOW_MAX, F.lit(CHURN_LABELS[0]))
            .when(rate <= CHURN_MEDIUM_MAX, F.lit(CHURN_LABELS[1]))
            .otherwise(F.lit(CHURN_LABELS[2])))


def translated_label(label: Column, names: dict[str, str]) -> Column:
    """``label`` under its name in ``names``; a label without one stays, as does NULL."""
    if not names:
        return label
    pairs = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, label), label)


def label_index(label: Column, labels: tuple[str, str, str]) -> Column:
    return (F.when(label == labels[0], F.lit(0))
            .when(label == labels[1], F.lit(1))
            .when(label == labels[2], F.lit(2)))


def segment_number(check_label: Column, frequency_label: Column, churn_label_col: Column) -> Column:
    """Segment 1..27 = 9a + 3f + c + 1; NULL when any label is NULL."""
    a = label_index(check_label, CHECK_LABELS)
    f = label_index(frequency_label, FREQUENCY_LABELS)
    c = label_index(churn_label_col, CHURN_LABELS)
    return (a * 9 + f * 3 + c + 1).cast("int")
