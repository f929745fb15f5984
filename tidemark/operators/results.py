"""Operators over detector results: reading policies, deduplication and reports.

``files`` is a listing ``path, size_bytes, modified_at`` and ``lines`` the
lines ``path, line_no, line`` of a result folder (see
:mod:`tidemark.sources.results`). A row's version is
``(modified_at, path, line_no)``: a window written again by a newer part
replaces the older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import join_on_keys, ordered_rank, running_ewma, running_max
from tidemark.operators.windows import interval_us
from tidemark.sources.results import RESULT_FIELDS, ROW_COLUMNS, parse_lines

DEDUPED_COLUMNS = ["symbol", "window_end", "window_start", "latest_close", "ewma", "z_score",
                   "is_z_anomaly", "upper_band", "lower_band", "is_band_anomaly"]
WINDOW_ROW_COLUMNS = ["symbol", "window_start", "window_end", "latest_close", "ewma", "z_score",
                      "is_z_anomaly", "upper_band", "lower_band", "is_band_anomaly"]


def _with_file(files: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    parsed = parse_lines(lines)
    listing = files.select("path", "size_bytes", "modified_at")
    return parsed.join(listing, "path", how)


def folder_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every non-empty part, typed (bad fields NULL), repeats kept."""
    rows = _with_file(files, lines).where(F.col("size_bytes") > 0)
    return rows.select(*ROW_COLUMNS)


def valid_file_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the non-empty parts whose every line is a valid result."""
    rows = _with_file(files, lines).where(F.col("size_bytes") > 0)
    clean = F.bool_and("_valid").over(Window.partitionBy("path"))
    return rows.withColumn("_clean", clean).where("_clean").select(*ROW_COLUMNS)


def valid_line_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every valid line of every part; malformed lines are left out."""
    rows = _with_file(files, lines, "left")
    return rows.where(F.col("_valid")).select(*ROW_COLUMNS)


def invalid_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines :func:`valid_line_rows` leaves out, with path and text."""
    return parse_lines(lines).where(~F.col("_valid")).select("path", "line_no", "line")


def recent_file_rows(files: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """Valid lines of the ``n`` most recently modified non-empty parts (ties to
    the greater path), chosen over the whole folder."""
    newest = (files.where(F.col("size_bytes") > 0)
              .orderBy(F.col("modified_at").desc(), F.col("path").desc()).limit(n)
              .select("path", "size_bytes", "modified_at"))
    # At most n rows: broadcasting the chosen listing is bounded by n.
    rows = parse_lines(lines).join(F.broadcast(newest), "path")
    return rows.where(F.col("_valid")).select(*ROW_COLUMNS)


def typed_results(rows: DataFrame) -> DataFrame:
    """Flags with NULL read as false, and ``is_anomaly`` = either flag."""
    z = F.coalesce("is_z_anomaly", F.lit(False))
    band = F.coalesce("is_band_anomaly", F.lit(False))
    return rows.select("path", "line_no", "symbol", "window_start", "window_end", "latest_close",
                       "ewma", "z_score", z.alias("is_z_anomaly"), "upper_band", "lower_band",
                       band.alias("is_band_anomaly"), (z | band).alias("is_anomaly"))


def dedupe_results(rows: DataFrame) -> DataFrame:
    """One row per ``(symbol, window_end)``: the greatest
    ``(modified_at, path, line_no)``; ``version_path``/``version_line`` name it.

    ``max_by`` combines partially on the map side, so repeated windows never
    meet in one task.
    """
    value_cols = [c for c in RESULT_FIELDS if c != "window_end"]
    version = F.struct("modified_at", "path", "line_no")
    best = F.max_by(F.struct(*value_cols, "modified_at", "path", "line_no"), version)
    out = rows.groupBy("symbol", "window_end").agg(best.alias("_b"))
    return out.select("symbol", "window_end", *[F.col("_b")[c].alias(c) for c in value_cols],
                      F.col("_b.path").alias("version_path"),
                      F.col("_b.line_no").alias("version_line"),
                      F.col("_b.modified_at").alias("version_modified_at"))


def is_flagged():
    return F.coalesce("is_z_anomaly", F.lit(False)) | F.coalesce("is_band_anomaly", F.lit(False))


def anomalies(rows: DataFrame) -> DataFrame:
    """Rows where either flag is true; a NULL flag counts as not set."""
    return rows.where(is_flagged())


def latest_per_symbol(rows: DataFrame, order: str = "window_end") -> DataFrame:
    """Per symbol, the row with the greatest ``order``."""
    cols = [c for c in rows.columns if c != "symbol"]
    best = F.max_by(F.struct(*cols), F.col(order))
    return rows.groupBy("symbol").agg(best.alias("_b")).select(
        "symbol", *[F.col("_b")[c].alias(c) for c in cols])


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the least ``(path, line_no)``, numbered, each with
    the total row count (a scalar subquery, not a join)."""
    total = rows.agg(F.count(F.lit(1))).scalar()
    first = rows.orderBy("path", "line_no").limit(n)
    pos = F.row_number().over(Window.orderBy("path", "line_no"))
    return first.select(pos.cast("int").alias("position"), "*").withColumn("total_rows", total)


def with_series_ewma(rows: DataFrame, alpha: float = 0.3, name: str = "ewma_slow") -> DataFrame:
    """Running EWMA of ``latest_close`` per symbol in ``window_end`` order."""
    return running_ewma(rows, ["symbol"], "window_end", "latest_close", alpha=alpha, name=name)


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per symbol and UTC day of window_end: windows, flags and max abs z."""
    return (rows.groupBy("symbol", F.to_date("window_end").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count(F.when(F.col("is_z_anomaly"), 1)).alias("z_anomalies"),
                 F.count(F.when(F.col("is_band_anomaly"), 1)).alias("band_anomalies"),
                 F.count(F.when(is_flagged(), 1)).alias("any_anomalies"),
                 F.max(F.abs("z_score")).alias("max_abs_z")))


def episodes(rows: DataFrame, step: str = "1 minute") -> DataFrame:
    """Runs of flagged windows whose window_end values are one step apart.

    Consecutive windows of a run have consecutive ranks, so ``window_end -
    rank * step`` is constant exactly along a run and names it; the rank is
    computed by time blocks (:func:`ordered_rank`), never by gathering a symbol.
    """
    unit = interval_us(step)
    flagged = anomalies(rows).select("symbol", "window_end", "z_score")
    ranked = ordered_rank(flagged, ["symbol"], "window_end", name="_r")
    run = F.unix_micros("window_end") - F.col("_r") * F.lit(unit)
    peak_order = F.when(F.col("z_score").isNotNull(),
                        F.struct(F.abs("z_score"), -F.unix_micros("window_end")))
    return (ranked.withColumn("_run", run).groupBy("symbol", "_run")
            .agg(F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"),
                 F.count(F.lit(1)).alias("windows"),
                 F.max_by("z_score", peak_order).alias("peak_z"))
            .drop("_run"))


def trend_flips(signals: DataFrame) -> DataFrame:
    """Rows whose trend differs from that of the symbol's previous row with one."""
    told = signals.where(F.col("trend").isNotNull()).withColumn("_told", F.struct("window_end", "trend"))
    known = running_max(told, ["symbol"], "window_end", "_told", own=False, name="_was")
    return known.where(F.col("_was.trend") != F.col("trend")).select(
        "symbol", "window_end", F.col("_was.trend").alias("from_trend"), F.col("trend").alias("to_trend"),
        "latest_close", "ewma")


def market_wide(rows: DataFrame, min_flagged: int = 2) -> DataFrame:
    """Window ends at which at least ``min_flagged`` symbols are flagged.

    Rows are unique per (symbol, window_end), so counting symbols per window
    end counts distinct symbols.
    """
    agg = rows.groupBy("window_end").agg(
        F.count("symbol").alias("symbols"),
        F.count(F.when(is_flagged(), F.col("symbol"))).alias("flagged"))
    return (agg.where(F.col("flagged") >= min_flagged)
            .withColumn("share", F.col("flagged") / F.col("symbols")))


def top_by_day(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` rows with the largest abs(z_score), ties by
    symbol then window_end. Each (day, symbol) keeps its own top k first, so
    the per-day ranking sees at most ``k`` rows per symbol."""
    scored = (rows.where(F.col("z_score").isNotNull())
              .withColumn("trade_date", F.to_date("window_end"))
              .withColumn("_a", F.abs("z_score")))
    order = [F.col("_a").desc(), F.col("symbol").asc(), F.col("window_end").asc()]
    per_symbol = (scored.withColumn("_rs", F.row_number().over(
        Window.partitionBy("trade_date", "symbol").orderBy(*order)))
        .where(F.col("_rs") <= k))
    ranked = per_symbol.withColumn("rank", F.row_number().over(
        Window.partitionBy("trade_date").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "trade_date", "rank", "symbol", "window_end", "z_score", "latest_close")


#: Signals that expect the price to rise or to fall; the others name no direction.
RISING, FALLING = ("bullish", "undervalued"), ("bearish", "overbought")


def signal_outcomes(signals: DataFrame, horizons_minutes: tuple[int, ...] = (5, 15, 60)) -> DataFrame:
    """What the price did after each signal.

    ``signals`` has a row per symbol and ``window_end`` with ``latest_close``,
    ``trend``, ``band_signal`` and ``z_alert``. A row is compared with the
    symbol's row exactly one horizon later, where both prices are above 0, and
    counts once under each signal that it carries and under ``all``. A hit is
    a change in the direction that the signal expects.
    """
    priced = signals.where(F.col("latest_close") > 0)
    horizon = F.explode(F.array(*[F.lit(h) for h in horizons_minutes])).alias("horizon_minutes")
    later = priced.select("symbol", "window_end", F.col("latest_close").alias("later"), horizon).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_end") - F.col("horizon_minutes") * F.lit(60_000_000).cast("long")))
    carried = F.array_compact(F.array("trend", "band_signal", F.when(F.col("z_alert").isNotNull(), "z_alert"),
                                      F.lit("all")))
    change = F.col("later") - F.col("latest_close")
    rows = join_on_keys(priced, later, ["symbol", "window_end"]).select(
        F.explode(carried).alias("signal"), "horizon_minutes", change.alias("change"), "latest_close")
    signal = F.col("signal")
    hit = F.when(signal.isin(*RISING), F.col("change") > 0).when(signal.isin(*FALLING), F.col("change") < 0)
    return (rows.groupBy("signal", "horizon_minutes")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.avg(100 * F.col("change") / F.col("latest_close")).alias("mean_change_pct"),
                 F.sum(hit.cast("bigint")).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("windows")))


def volatility_spikes(rows: DataFrame, *, size: str = "5 minutes", past: str = "1 hour", least: int = 10,
                      width: float = 2.0) -> DataFrame:
    """Windows whose bands are far wider than usual in the time before them.

    ``band_width`` is the width of the bands in percent of their middle. It is
    compared with those of the symbol's windows (of length ``size``) that ended
    before this one began, less than ``past`` earlier; with fewer than ``least``
    of them nothing is judged.
    """
    size_us, past_us, day = interval_us(size), interval_us(past), interval_us("1 day")
    middle = (F.col("upper_band") + F.col("lower_band")) / 2
    rows = rows.select("symbol", "window_end", F.unix_micros("window_end").alias("_t"), F.when(
        middle > 0, 100 * (F.col("upper_band") - F.col("lower_band")) / middle).alias("band_width"))
    # A day is judged on its own, with the end of the day before at hand.
    own = F.col("_t") - F.pmod("_t", F.lit(day))
    late = F.col("_t") + size_us + past_us >= own + day
    rows = rows.withColumn("_own", own).withColumn(
        "_day", F.explode(F.when(late, F.array(own, own + day)).otherwise(F.array(own))))
    before = Window.partitionBy("symbol", "_day").orderBy("_t").rangeBetween(-size_us - past_us + 1, -size_us)
    value = F.col("band_width")
    rows = rows.withColumns({"_n": F.count(value).over(before), "_low": F.min(value).over(before), "_high": F.max(value).over(before),
                             "_mean": F.avg(value).over(before), "_sd": F.stddev_samp(value).over(before)})
    limit = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(F.col("_mean") + width * F.col("_sd"))
    enough = F.col("_n") >= least
    return rows.where("_day = _own").select("symbol", "window_end", "band_width", F.when(enough, F.col("_mean")).alias("usual_width"),
                                            F.when(enough, value > limit).alias("is_spike"))
