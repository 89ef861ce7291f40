"""Summaries and checks of passenger tables (baseline and batches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.columns import is_missing, present, utc_ts
from ..workspace import stored
from .prefix import crowded_keys, neighbour, running_total


def _survived():
    return F.col("Survived") == 1


def _rate(n: str = "n", k: str = "n_survived"):
    return (F.col(k) / F.col(n)).alias("rate")


def title_survival_rates(prepared: DataFrame) -> DataFrame:
    """Per Title: rows, survivors, rate and mean filled Age."""
    return prepared.groupBy("Title").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_survived(), 1)).alias("n_survived"),
        F.avg("Age").alias("mean_age"),
    ).select("Title", "n", "n_survived", _rate(), "mean_age")


def survival_rollup(passengers: DataFrame) -> DataFrame:
    """Survival by (Sex, Pclass) with per-Sex subtotals and a grand total."""
    g = passengers.rollup("Sex", "Pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_survived(), 1)).alias("n_survived"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return g.select(level.alias("level"), "Sex", "Pclass", "n", "n_survived", _rate())


def age_band_survival(passengers: DataFrame) -> DataFrame:
    """Survival by ten-year age band; missing ages form the NULL band."""
    band = F.when(present("Age"), (F.floor(F.col("Age") / 10) * 10).cast("int"))
    return (
        passengers.groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(_survived(), 1)).alias("n_survived"))
        .select("band_start", "n", "n_survived", _rate())
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_fare_quantiles(passengers: DataFrame, qs=DECILES, accuracy: int = 10000) -> DataFrame:
    """Approximate Fare quantiles per Pclass (mergeable sketches, no sort)."""
    agg = passengers.filter(present("Fare")).groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("Fare", list(qs), accuracy).alias("fares")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(
        "Pclass", "n", F.explode(F.arrays_zip(qarr.alias("q"), F.col("fares").alias("fare"))).alias("z")
    ).select("Pclass", F.col("z.q").alias("q"), "n", F.col("z.fare").alias("fare"))


def rule_accuracy(passengers: DataFrame) -> DataFrame:
    """Accuracy of 'female survives' per Pclass and overall (Pclass NULL)."""
    pred = F.when(F.col("Sex") == "female", 1.0).otherwise(0.0)
    correct = F.when(pred == F.col("Survived").cast("double"), 1)
    g = passengers.rollup("Pclass").agg(
        F.count(F.lit(1)).alias("n"), F.count(correct).alias("n_correct"), F.grouping_id().alias("gid")
    )
    return g.select(
        F.when(F.col("gid") == 0, F.col("Pclass")).alias("Pclass"),
        "n",
        "n_correct",
        (F.col("n_correct") / F.col("n")).alias("accuracy"),
    )


def _missingness(df: DataFrame, source: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in schemas.PASSENGER_FIELDS:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null"))
        if isinstance(f.dataType, T.DoubleType):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"{f.name}__nan"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__nan"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(c.rlike(r"^\s*$"), 1)).alias(f"{f.name}__blank"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__blank"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col(f"{f.name}__null").alias("n_null"),
            F.col(f"{f.name}__nan").alias("n_nan"),
            F.col(f"{f.name}__blank").alias("n_blank"),
        )
        for f in schemas.PASSENGER_FIELDS
    ]
    return wide.select(F.lit(source).alias("source"), "n_rows", F.explode(F.array(*entries)).alias("e")).select(
        "source", F.col("e.column").alias("column"), "n_rows", "e.n_null", "e.n_nan", "e.n_blank"
    )


def feature_missingness(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """NULL, NaN and blank counts of the 12 columns, baseline and batches."""
    return _missingness(passengers, "passengers").unionByName(_missingness(batches, "batches"))


def batch_profile(batches: DataFrame) -> DataFrame:
    """Per batch: rows, exact repeats, passengers, labels, missing values, means, arrival span."""
    per_row = batches.groupBy(*schemas.BATCH_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = per_row.groupBy("batch_id").agg(
        F.sum(F.col("_copies") - 1).alias("n_exact_repeats")
    )
    # Distinct passengers counted in two aggregation steps: no per-batch set.
    passengers = (
        batches.select("batch_id", "PassengerId").distinct().groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_passengers"))
    )
    main = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(F.col("Survived").isNotNull()).alias("labelled"),
        F.count(F.when(is_missing("Age"), 1)).alias("age_missing"),
        F.count(F.when(is_missing("Fare"), 1)).alias("fare_missing"),
        F.avg(F.when(present("Age"), F.col("Age"))).alias("age_mean"),
        F.avg(F.when(present("Fare"), F.col("Fare"))).alias("fare_mean"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return main.join(repeats, "batch_id").join(passengers, "batch_id").select(
        "batch_id",
        "n_rows",
        F.col("n_exact_repeats").cast("bigint").alias("n_exact_repeats"),
        "n_passengers",
        "labelled",
        "age_missing",
        "fare_missing",
        "age_mean",
        "fare_mean",
        utc_ts("first_arrived_at").alias("first_arrived_at"),
        utc_ts("last_arrived_at").alias("last_arrived_at"),
    )


def passenger_versions(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """Per PassengerId seen in batches: rows, distinct versions, batches, span, baseline match."""
    cols = schemas.PASSENGER_COLUMNS
    rows = batches.groupBy("PassengerId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    versions = (
        batches.select(*cols).distinct().groupBy("PassengerId").agg(F.count(F.lit(1)).alias("n_versions"))
    )
    nb = (
        batches.select("PassengerId", "batch_id").distinct().groupBy("PassengerId")
        .agg(F.count(F.lit(1)).alias("n_batches"))
    )
    known = passengers.select("PassengerId").distinct().withColumn("in_baseline", F.lit(True))
    # Null-safe equality of all 12 columns: an intersection of distinct rows.
    matching = (
        batches.select(*cols).intersect(passengers.select(*cols))
        .select("PassengerId").distinct().withColumn("matches_baseline", F.lit(True))
    )
    return (
        rows.join(versions, "PassengerId").join(nb, "PassengerId")
        .join(known, "PassengerId", "left").join(matching, "PassengerId", "left")
        .select(
            "PassengerId", "n_rows", "n_versions", "n_batches",
            utc_ts("first_seen").alias("first_seen"), utc_ts("last_seen").alias("last_seen"),
            F.coalesce("in_baseline", F.lit(False)).alias("in_baseline"),
            F.coalesce("matches_baseline", F.lit(False)).alias("matches_baseline"),
        )
    )


def unknown_passengers_per_batch(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: distinct passengers, and those the baseline lacks (ids ascending).

    The id list holds only unknown ids, a few percent of a batch.
    """
    ids = batches.select("batch_id", "PassengerId").distinct()
    known = passengers.select("PassengerId").distinct()
    unknown = ids.join(known, "PassengerId", "left_anti")
    n = ids.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_passengers"))
    u = unknown.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_unknown"), F.array_sort(F.collect_list("PassengerId")).alias("unknown_ids")
    )
    return n.join(u, "batch_id", "left").select(
        "batch_id",
        "n_passengers",
        F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"),
        F.coalesce("unknown_ids", F.array().cast("array<bigint>")).alias("unknown_ids"),
    )


VALIDATION_RULES = ["survived", "pclass", "sex", "age", "fare", "family", "embarked", "name"]


def passenger_rule_checks(df: DataFrame) -> DataFrame:
    """Add ``reasons``: names of the value rules each row breaks, in rule order."""
    age, fare = F.col("Age"), F.col("Fare")
    broken = {
        "survived": ~F.coalesce(F.col("Survived").isin(0, 1), F.lit(False)),
        "pclass": ~F.coalesce(F.col("Pclass").isin(1, 2, 3), F.lit(False)),
        "sex": ~F.coalesce(F.col("Sex").isin("male", "female"), F.lit(False)),
        "age": ~(age.isNull() | (~F.isnan(age) & (age >= 0) & (age <= 120))),
        "fare": ~(fare.isNull() | (~F.isnan(fare) & (fare >= 0))),
        "family": ~F.coalesce((F.col("SibSp") >= 0) & (F.col("Parch") >= 0), F.lit(False)),
        "embarked": ~(F.col("Embarked").isNull() | F.col("Embarked").isin("S", "C", "Q")),
        "name": ~F.coalesce(F.col("Name").contains(","), F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(broken[r], F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull()
    )
    return df.withColumn("reasons", reasons)


def validate_passengers(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (quarantined rows with reasons, rows that pass unchanged)."""
    checked = passenger_rule_checks(df)
    bad = checked.filter(F.size("reasons") > 0)
    good = checked.filter(F.size("reasons") == 0).drop("reasons")
    return bad, good


def _training_rows(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """What a passenger's training row can be: (PassengerId, arrived_at, batch_id, row).

    Baseline rows have no arrival and come before any labelled batch row.
    """
    row = F.struct(*schemas.PASSENGER_COLUMNS).alias("row")
    none = [F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(None).cast("bigint").alias("batch_id")]
    labelled = batches.filter(F.col("Survived").isNotNull())
    return passengers.select("PassengerId", *none, row).unionByName(labelled.select("PassengerId", "arrived_at", "batch_id", row))


def merge_labelled_batches(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert labelled batch rows into the passenger table, one row per passenger.

    Baseline rows rank below any batch row; among batch rows the latest
    arrived_at, then the greatest batch_id, then the greatest values win.  One
    shuffle on PassengerId with ``max_by`` over a rank struct keeps every group
    to a single running value.
    """
    rows = _training_rows(passengers, batches)
    return rows.groupBy("PassengerId").agg(F.max_by("row", F.struct("arrived_at", "batch_id", "row")).alias("row")).select("row.*")


def training_table_history(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """Every state of each passenger's training row, with the time it held.

    A labelled batch row replaces the state before it when it arrives, unless
    it is equal in all columns (NULL equals NULL, NaN equals NaN); of several
    at one instant the one that ``merge_labelled_batches`` would keep counts.
    ``valid_from`` is NULL for baseline rows and ``valid_to`` for present ones,
    so the table as of t holds the states with valid_from <= t < valid_to.
    Rows without a PassengerId have no history.

    All rows of a passenger are brought together once; only passengers with more
    rows than one task should take are spread over several.
    """
    rows = _training_rows(passengers, batches).filter(F.col("PassengerId").isNotNull())
    crowded = crowded_keys(rows, "PassengerId")
    if not crowded:
        return _states(rows.repartition("PassengerId"), whole_keys=True)
    apart = F.col("PassengerId").isin(crowded)
    return _states(rows.filter(~apart).repartition("PassengerId"), whole_keys=True).union(_states(rows.filter(apart), whole_keys=False))


def _states(rows: DataFrame, whole_keys: bool) -> DataFrame:
    """The states that training rows go through, with valid_from and valid_to."""
    last = rows.groupBy("PassengerId", "arrived_at").agg(F.max(F.struct("batch_id", "row"))["row"].alias("row"))
    changes = neighbour(last, ["PassengerId"], ["arrived_at"], "row", "before", whole_keys=whole_keys).filter(~F.col("row").eqNullSafe(F.col("before")))
    states = neighbour(changes.drop("before"), ["PassengerId"], ["arrived_at"], "arrived_at", "valid_to", ahead=True, whole_keys=whole_keys)
    return states.select("row.*", F.col("arrived_at").alias("valid_from"), "valid_to")


def training_data_per_version(passengers: DataFrame, batches: DataFrame, versions: DataFrame) -> DataFrame:
    """Size of the merged training table at each version's ``as_of``, and what changed since the version before.

    ``versions`` has version (1, 2, ...), run_id and as_of.  The as_of times cut
    time into segments, and all counts come from the distinct passengers of each
    segment: a labelled batch row had arrived by a version's as_of exactly when
    its segment is below the version's.  A version compared with its predecessor
    reads only the segments between the two.
    """
    arrived = batches.filter(F.col("Survived").isNotNull() & F.col("arrived_at").isNotNull()).select(
        "PassengerId", F.col("arrived_at").alias("t"), F.lit(None).cast("int").alias("version"), F.lit(0).alias("cut")
    ).distinct()
    cuts = versions.select(F.lit(None).cast("bigint").alias("PassengerId"), F.col("as_of").alias("t"), "version", F.lit(1).alias("cut"))
    placed = stored(running_total(arrived.unionByName(cuts), (), ["t", "cut"], "cut", "segment"), "segments")
    seen = placed.filter("cut = 0").select("PassengerId", "segment").distinct()
    at = placed.filter("cut = 1").select("version", "segment")

    known = passengers.select(F.col("PassengerId").alias("known")).distinct()
    first = seen.groupBy("PassengerId").agg(F.min("segment").alias("segment"))
    fresh = first.join(known.withColumn("old", F.lit(True)), F.col("PassengerId").eqNullSafe(F.col("known")), "left")
    grown = fresh.groupBy("segment").agg(F.count(F.lit(1)).alias("from_batches"), F.count_if(F.col("old").isNull()).alias("new"))
    kinds = ("from_batches", "new")

    def one_row_per_kind(df: DataFrame, version: str, after: int, **counts) -> DataFrame:
        entries = F.array(*(F.struct(F.lit(kind).alias("kind"), counts[kind].alias("n")) for kind in kinds))
        return df.select("segment", F.expr(version).alias("version"), F.lit(after).alias("after"), F.inline(entries))

    nothing = F.lit(0).cast("bigint")
    steps = one_row_per_kind(grown, "cast(null as int)", 1, from_batches=F.col("from_batches"), new=F.col("new"))
    reads = one_row_per_kind(at, "version", 0, from_batches=nothing, new=nothing)
    totals = running_total(steps.unionByName(reads), ["kind"], ["segment", "after"], "n", "total")
    sizes = totals.filter("after = 0").groupBy("version").agg(*(F.max(F.when(F.col("kind") == k, F.col("total"))).alias(k) for k in kinds))

    before = at.select((F.col("version") + 1).alias("version"), F.col("segment").alias("previous"))
    between = at.join(before, "version").filter("segment <> previous").select(
        "version", F.explode(F.sequence(F.least("segment", "previous"), F.greatest("segment", "previous") - 1)).alias("segment")
    )
    changed = between.join(seen, "segment").select("version", "PassengerId").distinct().groupBy("version").agg(F.count(F.lit(1)).alias("changed"))
    base = known.agg(F.count(F.lit(1))).scalar()
    return versions.join(sizes, "version").join(changed, "version", "left").select(
        "version", "run_id", "as_of", (F.col("new") + base).alias("n_passengers"), F.col("from_batches").alias("n_from_batches"),
        F.when(F.col("version") > 1, F.coalesce("changed", F.lit(0))).alias("n_changed"),
    )


def passengers_without_label(passengers: DataFrame, batches: DataFrame) -> DataFrame:
    """The latest batch row of each passenger who has no label in any table.

    Latest is by arrived_at, then batch_id, then the greatest values.
    """
    row = F.struct("arrived_at", "batch_id", *schemas.PASSENGER_COLUMNS)
    latest = batches.filter(F.col("PassengerId").isNotNull()).groupBy("PassengerId").agg(F.max(row).alias("row"), F.count("Survived").alias("labels"))
    return latest.filter("labels = 0").join(passengers.select("PassengerId"), "PassengerId", "left_anti").select("row.*")
