"""The campaign as marketing sends it: offers with names, contacts and segment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.rules import RUSSIAN_LABELS, is_valid_email, is_valid_phone, translated_label
from basketlens.operators.basis import consistent_rows

# Segment columns of the mailing and the profile columns that they show.
SEGMENTS = {
    "check_segment": "customer_average_check_segment",
    "frequency_segment": "customer_frequency_segment",
    "churn_segment": "customer_churn_segment",
}


def reachable_customers(personal_info: DataFrame) -> DataFrame:
    """Customers with a valid e-mail or phone; an invalid one of the two becomes NULL.

    Repeated rows count once; an id stored with differing rows is left out, as
    it is open whose contacts they are.
    """
    email, phone = F.col("customer_primary_email"), F.col("customer_primary_phone")
    return consistent_rows(personal_info, "customer_id").select(
        "customer_id", "customer_name", "customer_surname",
        F.when(is_valid_email(email), email).alias("email"), F.when(is_valid_phone(phone), phone).alias("phone"),
    ).where(F.col("email").isNotNull() | F.col("phone").isNotNull())


def campaign_mailing(offers: DataFrame, personal_info: DataFrame, profile: DataFrame,
                     labels: dict[str, dict[str, str]] = RUSSIAN_LABELS) -> DataFrame:
    """Each of the campaign's ``offers`` whose customer can be reached, with the customer's data.

    ``profile`` is ``customers``. ``labels`` maps the labels of its segment columns to
    those to send; a label without a mapping stays as it is. It never changes
    rows or segment numbers.
    """
    segments = profile.select("customer_id", "customer_segment", *(
        translated_label(F.col(c), labels.get(c, {})).alias(name) for name, c in SEGMENTS.items()))
    return (offers.join(reachable_customers(personal_info), "customer_id").join(segments, "customer_id", "left")
            .select("customer_id", "customer_name", "customer_surname", "email", "phone", *SEGMENTS, "customer_segment",
                    *(c for c in offers.columns if c != "customer_id")))


def unreachable_customers(offers: DataFrame, personal_info: DataFrame) -> DataFrame:
    """Customers with offers who can't be reached: ``customer_id``, their number of ``offers`` and the ``reason``."""
    stored = consistent_rows(personal_info, "customer_id").select("customer_id", F.lit(True).alias("_one_row"))
    return (offers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("offers"))
            .join(reachable_customers(personal_info), "customer_id", "left_anti")
            .join(stored, "customer_id", "left")
            .select("customer_id", "offers", F.when(F.col("_one_row"), "no valid e-mail or phone")
                    .otherwise("stored with differing data").alias("reason")))
