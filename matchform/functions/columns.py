"""Column expressions for parsing dirty numeric data and evaluating forecasts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, log, try_divide, when

# Spark's built-in cast also accepts "NaN", "12d" and "0x1p3", none of which is a valid number in a match record.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Keeps log loss finite when a forecast assigns zero probability to the actual outcome.
MIN_PROBABILITY = 1e-15


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite.

    Spark orders NaN above every other number, so an unhandled NaN would pass any ``>=`` threshold.
    """
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign, fraction, exponent and padding. Return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def mean_log_loss(probability: Column) -> Column:
    """Compute mean log loss from the probabilities assigned to the actual outcomes, ignoring nulls."""
    return avg(
        -log(
            when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(probability)
        )
    )


def upset_metrics(
    actual: Column, predicted: Column, row_filter: Column
) -> list[Column]:
    """Return aggregate expressions that evaluate upset predictions on the rows matching ``row_filter``.

    ``hits`` are true positives, ``misses`` are false negatives, and ``false_alarms`` are false positives.
    A rate is null if its denominator is zero.
    """
    n_matches = count_if(row_filter)
    actual_upsets = count_if(row_filter & actual)
    predicted_upsets = count_if(row_filter & predicted)
    true_positives = count_if(row_filter & actual & predicted)
    return [
        n_matches.alias("matches"),
        actual_upsets.alias("actual_upsets"),
        predicted_upsets.alias("predicted_upsets"),
        true_positives.alias("hits"),
        (actual_upsets - true_positives).alias("misses"),
        (predicted_upsets - true_positives).alias("false_alarms"),
        try_divide(actual_upsets, n_matches).alias("upset_rate"),
        try_divide(true_positives, predicted_upsets).alias("upset_precision"),
        try_divide(true_positives, actual_upsets).alias("upset_recall"),
    ]
