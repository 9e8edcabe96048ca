"""Row checks that quarantine malformed vendor rows before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A stored move date: four digits, '-', a month 00-12, '-', a day 00-31.
MOVE_DATE_SHAPE = r"^[0-9]{4}-(0[0-9]|1[0-2])-([0-2][0-9]|3[01])\z"
ZIP_SHAPE = r"^[0-9]{5}\z"
# Exactly one '@' with at least one character on each side.
EMAIL_SHAPE = r"^[^@]+@[^@]+\z"


def failed_checks(prospects: DataFrame) -> DataFrame:
    """Prospect rows with a list of the checks that they fail: BLANK_KEY, BAD_MOVE_DATE, BAD_ZIP, BAD_EMAIL."""
    md, zc, em = F.col("move_date"), F.col("zipcode"), F.col("email")
    checks = F.array(
        F.when(F.rtrim("prospect_key") == F.lit(""), F.lit("BLANK_KEY")),
        F.when((md != F.lit("0000-00-00")) & ~md.rlike(MOVE_DATE_SHAPE), F.lit("BAD_MOVE_DATE")),
        F.when(~zc.rlike(ZIP_SHAPE), F.lit("BAD_ZIP")),
        F.when(~em.rlike(EMAIL_SHAPE), F.lit("BAD_EMAIL")),
    )
    return prospects.withColumn("failed_checks", F.array_compact(checks))
