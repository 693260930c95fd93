"""Quantiles of pair minutes per stage and month, without listing the pairs.

Per (lot, stage), starts and ends are first counted per minute.  The number of
pairs whose minutes equal ``d`` is then the cross-correlation of the start
counts with the end counts at lag ``d`` (plus strictly ordered pairs inside one
minute at ``d = 0``).  That correlation is computed per group with a numpy FFT
in ``applyInPandas``: a group's input is at most one row per distinct minute it
spans, however many events a hot lot logs.  Histograms are summed per stage and
month, and a running count finds the quantile, which is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorflow.operators.stages import minute_counts

_HIST_SCHEMA = "stage string, event_year int, event_month int, d long, n long"

SMALL_GROUP_COMBINATIONS = 256
"""Groups with at most this many (start minute, end minute) combinations are paired by a join."""


def pair_minute_histogram(events: DataFrame) -> DataFrame:
    """Number of pairs per (stage, start's year and month, pair minutes)."""
    per_minute = minute_counts(events, ["event_year", "event_month"]).withColumnRenamed("_same_pairs", "_same")

    # Defined here so that it is shipped to the Python workers by value.
    def _histogram(pdf: pd.DataFrame) -> pd.DataFrame:
        """Pair-minute histogram of one (lot, stage): counts of pairs per minute difference d."""
        stage = pdf["stage"].iloc[0]
        m = pdf["_m"].to_numpy(dtype=np.int64)
        base = m.min()
        length = int(m.max() - base + 1)
        ends = np.zeros(length)
        np.add.at(ends, m - base, pdf["_ne"].to_numpy(dtype=np.float64))
        out = []
        starts_rows = pdf[pdf["_ns"] > 0]
        for (y, mo), part in starts_rows.groupby(["event_year", "event_month"], sort=False):
            starts = np.zeros(length)
            np.add.at(starts, part["_m"].to_numpy(dtype=np.int64) - base, part["_ns"].to_numpy(dtype=np.float64))
            size = 1 << int(2 * length - 1).bit_length()
            corr = np.fft.irfft(np.fft.rfft(ends, size) * np.conj(np.fft.rfft(starts, size)), size)[:length]
            counts = np.rint(corr).astype(np.int64)
            counts[0] = int(part["_same"].sum())
            nz = np.nonzero(counts)[0]
            if len(nz):
                out.append(
                    pd.DataFrame(
                        {
                            "stage": stage,
                            "event_year": int(y),
                            "event_month": int(mo),
                            "d": nz.astype(np.int64),
                            "n": counts[nz],
                        }
                    )
                )
        if not out:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in
                                 [("stage", "object"), ("event_year", "int32"), ("event_month", "int32"),
                                  ("d", "int64"), ("n", "int64")]})
        return pd.concat(out, ignore_index=True)

    # Groups with few distinct minutes pair their minutes directly (at most
    # SMALL_GROUP_COMBINATIONS rows per group); larger ones go through the FFT.
    sizes = per_minute.groupBy("lot_id", "stage").agg(
        (F.count(F.when(F.col("_ns") > 0, 1)) * F.count(F.when(F.col("_ne") > 0, 1))).alias("_combos")
    )
    tagged = per_minute.join(sizes, ["lot_id", "stage"], "inner")
    small = tagged.where(F.col("_combos") <= SMALL_GROUP_COMBINATIONS)
    large = tagged.where(F.col("_combos") > SMALL_GROUP_COMBINATIONS).drop("_combos")

    s_min = small.where(F.col("_ns") > 0).select(
        "lot_id", "stage", "event_year", "event_month", F.col("_m").alias("_ms"), "_ns", "_same"
    )
    e_min = small.where(F.col("_ne") > 0).groupBy("lot_id", "stage", "_m").agg(F.sum("_ne").alias("_ne"))
    cross = s_min.join(e_min, ["lot_id", "stage"], "inner").where(F.col("_m") > F.col("_ms")).select(
        "stage", "event_year", "event_month", (F.col("_m") - F.col("_ms")).alias("d"), (F.col("_ns") * F.col("_ne")).alias("n")
    )
    same = s_min.where(F.col("_same") > 0).select(
        "stage", "event_year", "event_month", F.lit(0).cast("long").alias("d"), F.col("_same").alias("n")
    )
    hist_large = large.groupBy("lot_id", "stage").applyInPandas(_histogram, _HIST_SCHEMA)
    hist = cross.unionByName(same).unionByName(hist_large)
    return hist.groupBy("stage", "event_year", "event_month", "d").agg(F.sum("n").alias("n"))


def pair_minute_quantiles(events: DataFrame, percents: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Pairs and the given percentiles of pair minutes per stage and start month.

    The p-th percentile is the smallest pair-minute value whose running count
    reaches p% of the group's pairs.  Each (stage, month) histogram holds at most
    one row per distinct minute difference.
    """
    hist = pair_minute_histogram(events)
    g = ["stage", "event_year", "event_month"]
    w_run = Window.partitionBy(*g).orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*g)
    ranked = hist.withColumns({"_cum": F.sum("n").over(w_run), "_total": F.sum("n").over(w_all)})
    aggs = [F.max("_total").alias("pairs")]
    for p in percents:
        reached = F.col("_cum") * F.lit(100) >= F.col("_total") * F.lit(p)
        aggs.append(F.min(F.when(reached, F.col("d"))).alias(f"p{p}_minutes"))
    return ranked.groupBy(*g).agg(*aggs)
