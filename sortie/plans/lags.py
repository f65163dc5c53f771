"""Inlet delays of the gas instruments, and the merged table with them removed.

Air takes some seconds from the inlet to each instrument.  A delay shows as the time shift
at which an instrument's signal agrees best with ozone, which is measured without a long line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortie.functions.timefn import micros
from sortie.functions.values import mask_spikes, nan_to_null
from sortie.operators.joins import bounded_broadcast
from sortie.plans.feeds import MERGED_COLUMNS, NITRATE_SPECIES, fgga_rows, merge_feeds, nitrate_name_parts, tidy_nitrates
from sortie.sources.tables import FGGA_GASES, FGGA_STATS

MAX_LAG = 30
# Seconds of a flight that one group compares; each group also gets the seconds around them.
BLOCK = 4096


def second_means(core_current: DataFrame, fine_nitrates: DataFrame, fgga_current: DataFrame, windows: DataFrame) -> DataFrame:
    """Mean of each signal and of ozone per flight and whole second in the airborne window, nulls left out."""
    w = windows.select("flightNumber", "startDate", "endDate")
    second = F.floor(micros("date") / 1_000_000).alias("second")
    ozone = core_current.dropDuplicates(["flightNumber", "date"]).select("flightNumber", "date", F.lit("ozone").alias("signal"), nan_to_null("O3_TECO").alias("value"))
    gases = F.array(*[F.struct(F.lit(g).alias("signal"), F.col(f"{g}_drymole").alias("value")) for g in FGGA_GASES])
    gases = fgga_rows(fgga_current).select("flightNumber", "date", F.inline(gases))
    clipped = ozone.union(gases).join(w, "flightNumber").where(F.col("date").between(F.col("startDate"), F.col("endDate")))
    nitrates = fine_nitrates.select("flightNumber", "date", F.col("spec").alias("signal"), mask_spikes("mr").alias("value"))
    rows = clipped.select("flightNumber", "date", "signal", "value").union(nitrates).where("value is not null")
    return rows.groupBy("flightNumber", "signal", second).agg(F.avg("value").alias("value"))


def _shifted_sums(block: pa.Table) -> pa.Table:
    """For each signal and lag: pairs with ozone in this block, their means and centred sums of products."""
    start = block["block"][0].as_py() * BLOCK
    series: dict[str, np.ndarray] = {}
    names, seconds, values = np.array(block["signal"].to_pylist()), block["second"].to_numpy() - start + MAX_LAG, block["value"].to_numpy()
    for name in np.unique(names).tolist():
        series[name] = np.full(BLOCK + 2 * MAX_LAG, np.nan)
        mine = names == name
        series[name][seconds[mine]] = values[mine]
    ozone = series.pop("ozone", np.full(BLOCK + 2 * MAX_LAG, np.nan))[MAX_LAG : MAX_LAG + BLOCK]
    rows = []
    for name, signal in series.items():
        for lag in range(-MAX_LAG, MAX_LAG + 1):
            other = signal[MAX_LAG + lag : MAX_LAG + lag + BLOCK]
            both = ~(np.isnan(ozone) | np.isnan(other))
            x, y = other[both], ozone[both]
            if len(x):
                dx, dy = x - x.mean(), y - y.mean()
                rows.append((name, lag, len(x), x.mean(), y.mean(), dx @ dx, dy @ dy, dx @ dy, x.min(), x.max(), y.min(), y.max()))
            else:
                rows.append((name, lag, 0, *[None] * 9))
    flight = pa.array([block["flightNumber"][0].as_py()] * len(rows), pa.string())
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.float64()] * 9]
    columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 12, kinds)]
    return pa.table([flight, *columns], names=["flightNumber", "signal", "lag", "n", "mx", "my", "xx", "yy", "xy", "x0", "x1", "y0", "y1"])


def correlations_by_lag(seconds: DataFrame) -> DataFrame:
    """``n`` pairs and Pearson's ``r`` of each flight's signals with ozone, for every whole lag up to ``MAX_LAG``.

    A signal at t + lag is paired with ozone at t.  A flight is cut into blocks of time, whose sums are merged
    about the common mean, so no task holds a whole flight and large levels cost no digits.
    """
    block = F.floor(F.col("second") / BLOCK)
    reach = F.when(F.col("signal") == "ozone", 0).otherwise(MAX_LAG)
    blocks = F.sequence(F.floor((F.col("second") - reach) / BLOCK), F.floor((F.col("second") + reach) / BLOCK))
    sums = seconds.withColumn("block", F.explode(blocks)).groupBy("flightNumber", "block").applyInArrow(
        _shifted_sums,
        "flightNumber string, signal string, lag long, n long, mx double, my double, xx double, yy double, xy double, x0 double, x1 double, y0 double, y1 double",
    )
    w = Window.partitionBy("flightNumber", "signal", "lag")
    mean = lambda m: F.try_divide(F.sum(F.col("n") * F.col(m)).over(w), F.sum("n").over(w))
    sums = sums.withColumns({"dx": F.col("mx") - mean("mx"), "dy": F.col("my") - mean("my")})
    total = lambda s, a, b: F.sum(F.col(s) + F.col("n") * F.col(a) * F.col(b))
    merged = sums.groupBy("flightNumber", "signal", "lag").agg(
        F.sum("n").alias("n"),
        total("xx", "dx", "dx").alias("xx"), total("yy", "dy", "dy").alias("yy"), total("xy", "dx", "dy").alias("xy"),
        ((F.min("x0") < F.max("x1")) & (F.min("y0") < F.max("y1"))).alias("vary"),
    )
    r = F.try_divide(F.col("xy"), F.sqrt(F.col("xx")) * F.sqrt(F.col("yy")))
    return merged.select("flightNumber", "signal", "lag", "n", F.when((F.col("n") >= 2) & F.col("vary"), r).alias("r"))


def inlet_lags(seconds: DataFrame) -> DataFrame:
    """The lag at which each flight's signals agree best with ozone, with its pairs and correlation.

    Lags with fewer than half the pairs of the best covered one don't count.  Of equally
    strong ones (at nine decimals) the smallest shift is taken, and of a pair of signs the negative.
    """
    by_lag = correlations_by_lag(seconds)
    most = F.max("n").over(Window.partitionBy("flightNumber", "signal"))
    counts = by_lag.withColumn("counts", F.col("r").isNotNull() & (2 * F.col("n") >= most))
    rank = F.struct(F.round(F.abs("r"), 9), -F.abs("lag"), -F.col("lag"))
    best = F.max_by(F.struct("lag", "n", "r"), F.when(F.col("counts"), rank))
    found = counts.groupBy("flightNumber", "signal").agg(best.alias("best"), F.max(F.when(F.col("lag") == 0, F.col("r"))).alias("r_zero"))
    return found.select("flightNumber", "signal", "best.lag", "best.n", "best.r", "r_zero")


def channel_shifts(lags: DataFrame) -> DataFrame:
    """Seconds to move each flight's channels by: the lag where the correlation stands out, else 0."""
    clear = F.abs("r") > 3 / F.sqrt("n")
    shift = lambda s: F.coalesce(F.max(F.when((F.col("signal") == s) & clear, F.col("lag"))), F.lit(0)).alias(f"{s}_shift")
    return lags.groupBy("flightNumber").agg(*[shift(s) for s in (*NITRATE_SPECIES, *FGGA_GASES)])


def lag_corrected_merge(core_10s: DataFrame, nitrate_current: DataFrame, fgga_current: DataFrame, particles: list[DataFrame], windows: DataFrame, lags: DataFrame) -> DataFrame:
    """The merged table with the samples of each gas channel moved back by its inlet delay.

    Samples are moved before airborne windows and buckets apply, so a sample lands in the bucket
    in which its air entered the inlet.  The ``_shift`` columns hold the seconds taken off.
    """
    shifts = bounded_broadcast(channel_shifts(lags))
    columns = [f"{s}_shift" for s in (*NITRATE_SPECIES, *FGGA_GASES)]
    moved = lambda rows, shift: rows.withColumn("date", F.timestamp_micros(micros("date") - F.coalesce(shift, F.lit(0)) * 1_000_000)).drop(*columns)
    spec = nitrate_name_parts("name")[0]
    shift = F.when(spec == "no", F.col("no_shift")).when(spec == "no2", F.col("no2_shift"))
    feeds = [tidy_nitrates(moved(nitrate_current.join(shifts, "flightNumber", "left"), shift), windows)]
    rows = fgga_rows(fgga_current).join(shifts, "flightNumber", "left")
    for gas in FGGA_GASES:
        bucket = F.timestamp_micros(F.floor(micros("date") / 10_000_000) * 10_000_000).alias("date")
        feeds.append(moved(rows, F.col(f"{gas}_shift")).groupBy("flightNumber", bucket).agg(*[F.avg(f"{gas}_{s}").alias(f"{gas}_{s}") for s in FGGA_STATS]))
    merged = merge_feeds(core_10s, [*feeds, *particles]).join(shifts, "flightNumber", "left")
    return merged.select(*MERGED_COLUMNS, *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])
