"""What outage forecasts are verified against, and the baseline they have to beat."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.functions.timeparse import hour_floor, parse_utc
from gridlabels.operators.labels import DEFAULT_THRESHOLD, labels_from_peaks, state_of
from gridlabels.operators.verify import ranks_of_counts


def utility_hours(placed: DataFrame) -> DataFrame:
    """Largest count per county, hour and utility; hour or count is null where none is known."""
    return (placed.groupBy("fips", hour_floor(parse_utc("observed_at")).alias("time_block"), "utility_id")
            .agg(F.max("customers_out").alias("peak")))


def labels_of(hours: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return labels_from_peaks(hours.where("time_block IS NOT NULL AND peak IS NOT NULL"), threshold)


def verification_set(hours: DataFrame, log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """County-hours with a known state: labelled, or watched and quiet.

    ``hours`` comes from ``utility_hours``.  A utility serves the counties its records lie
    in, and watches them in every hour with a successful collection.  Hours without a
    label and without a watching utility are unknown and have no row.
    """
    serving = hours.where("utility_id IS NOT NULL").select("fips", "utility_id").distinct()
    watched = (log.where("status = 'ok' AND pass_ts IS NOT NULL")
               .select("utility_id", hour_floor("pass_ts").alias("time_block")).distinct())
    n_watched = serving.join(watched, "utility_id").groupBy("fips", "time_block").agg(F.count(F.lit(1)).alias("n_watched"))
    n_serving = serving.groupBy("fips").agg(F.count(F.lit(1)).alias("n_serving"))
    zero = F.lit(0)
    return (labels_of(hours, threshold).join(n_watched, ["fips", "time_block"], "full").join(n_serving, "fips", "left")
            .select("fips", "time_block", F.coalesce("customers_out", zero.cast("bigint")).alias("customers_out"),
                    F.coalesce("outage_flag", zero).alias("outage_flag"),
                    F.coalesce("n_serving", zero.cast("bigint")).alias("n_serving"),
                    F.coalesce("n_watched", zero.cast("bigint")).alias("n_watched")))


def score_persistence(known: DataFrame, lead: timedelta = timedelta(hours=48)) -> DataFrame:
    """Per state, how well the flag of ``lead`` earlier forecasts the flag of each county-hour.

    County-hours whose earlier state is unknown are not scored.
    """
    forecast = known.select("fips", (F.col("time_block") + F.lit(lead)).alias("time_block"), F.col("outage_flag").alias("forecast"))
    f, o = F.col("forecast") == 1, F.col("outage_flag") == 1
    scored = known.join(forecast, ["fips", "time_block"]).groupBy(state_of().alias("state_fp")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(f & o).alias("hits"), F.count_if(~f & o).alias("misses"),
        F.count_if(f & ~o).alias("false_alarms"), F.count_if(~f & ~o).alias("correct_quiet"))
    hits, misses, false_alarms = F.col("hits"), F.col("misses"), F.col("false_alarms")
    return scored.select(
        "*", F.try_divide(hits, hits + misses).alias("hit_rate"),
        F.try_divide(false_alarms, hits + false_alarms).alias("false_alarm_ratio"),
        F.try_divide(hits, hits + misses + false_alarms).alias("success_index"))


def score_forecast(forecast: DataFrame, known: DataFrame) -> DataFrame:
    """How well probabilities of an outage forecast the flags of ``known``, lead by lead.

    ``forecast`` has ``fips``, ``run_time``, ``lead_hours`` and ``probability``, which is meant for the
    hour ``run_time`` plus the lead.  Rows without a probability or a known flag are not scored.
    ``skill`` compares the Brier score with that of always forecasting the base rate.  ``roc_area``
    is the share of pairs of a flagged and an unflagged forecast in which the flagged one has the
    higher probability, found from ranks; ties count half.
    """
    hour = F.timestamp_seconds(F.unix_seconds("run_time") + F.col("lead_hours") * 3600)
    meant = forecast.where("probability IS NOT NULL").select("fips", hour.alias("time_block"), F.col("lead_hours").cast("int").alias("lead_hours"), "probability")
    # one row for each probability of a lead, however many forecasts share it
    shared = (meant.join(known.select("fips", "time_block", "outage_flag"), ["fips", "time_block"])
              .groupBy("lead_hours", "probability").agg(F.count(F.lit(1)).alias("n"), F.sum("outage_flag").alias("flagged")))
    sums = ranks_of_counts(shared, "probability", 1 / 1024, by=("lead_hours",)).groupBy("lead_hours").agg(
        F.sum("n").alias("n_scored"), F.sum("flagged").alias("flagged"), F.sum(F.col("flagged") * F.col("rank")).alias("ranks"),
        F.sum(F.expr("flagged * pow(probability - 1, 2) + (n - flagged) * pow(probability, 2)")).alias("error"))
    return (sums.withColumn("base_rate", F.expr("flagged / n_scored")).withColumn("brier", F.expr("error / n_scored"))
            .select("lead_hours", "n_scored", "base_rate", "brier", F.expr("1 - try_divide(brier, base_rate * (1 - base_rate))").alias("skill"),
                    F.expr("try_divide(ranks - flagged * (flagged + 1) / 2, flagged * (n_scored - flagged))").alias("roc_area")))
