"""Orders for chargebacks whose invoice number was mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyrisk.plans.calibration import norm_key


def shortened(text: str) -> Column:
    """A text and all texts that lack one of its characters.

    Two texts that are one typing error apart have at least one of these in common.
    """
    places = F.sequence(F.lit(1), F.char_length(text))
    without = F.transform(places, lambda n: F.concat(F.substring(text, F.lit(1), n - 1), F.substring(text, n + 1, F.char_length(text))))
    return F.array_distinct(F.array_append(without, F.col(text)))


def one_error_apart(one: str, other: str) -> Column:
    """One character inserted, removed or replaced, or two neighbours swapped."""
    distance, places = F.levenshtein(one, other), F.sequence(F.lit(1), F.char_length(one) - 1)

    def swapped(n: Column) -> Column:
        return F.concat(F.substring(one, F.lit(1), n - 1), F.substring(one, n + 1, F.lit(1)), F.substring(one, n, F.lit(1)),
                        F.substring(one, n + 2, F.char_length(one)))

    same_length = (F.char_length(one) == F.char_length(other)) & (F.char_length(one) > 1)
    return (distance == 1) | F.when((distance == 2) & same_length, F.exists(places, lambda n: swapped(n) == F.col(other))).otherwise(False)


def misspelt_chargeback_invoices(chargebacks: DataFrame, orders: DataFrame) -> DataFrame:
    """Chargebacks without an order, beside the orders whose invoice number is one typing error away.

    Numbers are compared trimmed and lower-cased. Only pairs that share a
    shortened form are compared, found by an ordinary join over distinct numbers.
    """
    known = orders.withColumn("_known", norm_key("invoicenum")).where(F.col("_known") != "")
    records = chargebacks.withColumn("_given", norm_key("invoice")).where(F.col("_given") != "")
    numbers = known.select("_known").distinct()
    unmatched = records.join(numbers, F.col("_given") == F.col("_known"), "left_anti")
    forms = unmatched.select("_given").distinct().withColumn("_form", F.explode(shortened("_given")))
    pairs = (
        forms.join(numbers.withColumn("_form", F.explode(shortened("_known"))), "_form")
        .select("_given", "_known").distinct().where(one_error_apart("_given", "_known"))
    )
    return unmatched.join(pairs, "_given").join(known.withColumnRenamed("amount", "_order_amount"), "_known").select(
        "id", "invoice", "transactionid", "invoicenum", F.col("amount").alias("chargeback_amount"), "currency",
        F.col("_order_amount").alias("order_amount"))
