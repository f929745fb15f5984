"""Turn a detector window into the wording a trader reads.

* trend: ``bullish`` when the latest price is above the window EWMA,
  ``bearish`` when at or below it, NULL when either is missing.
* band signal: only when the band flag is true: ``overbought`` above the upper
  band, otherwise ``undervalued``.
* z alert: ``z=`` and the z-score with two decimals (rounded half away from
  zero) when ``abs(z)`` passes the threshold; the stored flag is not read.
* suggestion: the parts present, in that order, joined by `` | ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The labels and separator of the suggestion text.
BULLISH, BEARISH = "bullish", "bearish"
OVERBOUGHT, UNDERVALUED = "overbought", "undervalued"
SEPARATOR = " | "


def trend(price: Column, ewma: Column) -> Column:
    return F.when(price > ewma, F.lit(BULLISH)).when(price <= ewma, F.lit(BEARISH))


def band_signal(flag: Column, price: Column, upper: Column) -> Column:
    return (F.when(flag & (price > upper), F.lit(OVERBOUGHT))
            .when(flag, F.lit(UNDERVALUED)))


def z_alert(z: Column, threshold: float = 2.0) -> Column:
    # Spark's round on a double is HALF_UP on its decimal form: half away from zero.
    return F.when(F.abs(z) > F.lit(float(threshold)),
                  F.concat(F.lit("z="), F.format_string("%.2f", F.round(z, 2))))


def suggestion(trend_c: Column, band_c: Column, alert_c: Column) -> Column:
    return F.nullif(F.concat_ws(SEPARATOR, trend_c, band_c, alert_c), F.lit(""))


def with_signals(df, price="latest_close", ewma="ewma", flag="is_band_anomaly",
                 upper="upper_band", z="z_score", threshold: float = 2.0):
    """Add ``trend, band_signal, z_alert, suggestion`` to a result DataFrame."""
    return (df
            .withColumn("trend", trend(F.col(price), F.col(ewma)))
            .withColumn("band_signal", band_signal(F.col(flag), F.col(price), F.col(upper)))
            .withColumn("z_alert", z_alert(F.col(z), threshold))
            .withColumn("suggestion", suggestion(F.col("trend"), F.col("band_signal"),
                                                 F.col("z_alert"))))
