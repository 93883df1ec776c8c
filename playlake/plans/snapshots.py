"""Jobs over listener snapshots: changes, history, growth, transitions, and
the stored current-listener tables kept by refresh and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import snapshots as ops
from playlake.functions.labels import canonical_subscription as canon
from playlake.operators.core import (count_by, count_enriched, dedupe_rows, enriched_dataset,
                                     latest_snapshot, valid_plays)
from playlake.operators.quality import delivered_days
from playlake.plans.reports import ENRICHED_DATASET_SQL
from playlake.plans.sqltext import canonical_subscription
from playlake.session import path_exists, work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_parquet
from playlake.sources.tables import LISTENER_ATTRIBUTES, LISTENER_COLUMNS

_ATTRS = ", ".join(LISTENER_ATTRIBUTES)
_DAYS_SQL = """days AS (
  SELECT snapshot_day, row_number() OVER (ORDER BY snapshot_day) - 1 AS k,
         lag(snapshot_day) OVER (ORDER BY snapshot_day) AS prev_day,
         lead(snapshot_day) OVER (ORDER BY snapshot_day) AS next_day
  FROM (SELECT DISTINCT snapshot_day FROM listeners) d)"""


def listener_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listeners that joined, left or changed between consecutive snapshots."""
    return ops.listener_changes(tables.listeners(spark, root))


LISTENER_CHANGES_SQL = f"""
WITH {_DAYS_SQL},
prof AS (
  SELECT listener_id, snapshot_day,
         list_sort(list(DISTINCT ({_ATTRS}))) AS profile,
         {', '.join(f"list_sort(list(DISTINCT {{'v': {c}}})) AS {c}" for c in LISTENER_ATTRIBUTES)}
  FROM listeners GROUP BY listener_id, snapshot_day),
cur AS (SELECT p.*, d.prev_day FROM prof p JOIN days d USING (snapshot_day) WHERE d.prev_day IS NOT NULL),
prev AS (SELECT p.*, d.next_day FROM prof p JOIN days d USING (snapshot_day) WHERE d.next_day IS NOT NULL),
j AS (
  SELECT coalesce(c.listener_id, p.listener_id) AS listener_id,
         coalesce(c.snapshot_day, p.next_day) AS snapshot_day,
         coalesce(c.prev_day, p.snapshot_day) AS prev_day,
         CASE WHEN p.listener_id IS NULL THEN 'joined' WHEN c.listener_id IS NULL THEN 'left'
              WHEN c.profile <> p.profile THEN 'changed' END AS change,
         list_filter([{', '.join(f"CASE WHEN c.{a} <> p.{a} THEN '{a}' END" for a in LISTENER_ATTRIBUTES)}],
                     lambda x: x IS NOT NULL) AS cols
  FROM cur c FULL OUTER JOIN prev p ON c.listener_id = p.listener_id AND c.snapshot_day = p.next_day)
SELECT listener_id, snapshot_day, prev_day, change,
       CASE WHEN change = 'changed' THEN cols ELSE []::VARCHAR[] END AS columns
FROM j WHERE change IS NOT NULL
"""


def listener_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity-interval history of listener attribute rows."""
    return ops.listener_history(tables.listeners(spark, root))


LISTENER_HISTORY_SQL = f"""
WITH {_DAYS_SQL},
r AS (SELECT DISTINCT listener_id, {_ATTRS}, snapshot_day FROM listeners),
i AS (SELECT r.*, d.k, d.k - row_number() OVER (PARTITION BY listener_id, {_ATTRS} ORDER BY d.k) AS island
      FROM r JOIN days d USING (snapshot_day)),
g AS (SELECT listener_id, {_ATTRS}, min(snapshot_day) AS valid_from, max(k) AS last_k
      FROM i GROUP BY listener_id, {_ATTRS}, island)
SELECT g.listener_id, {', '.join('g.' + a for a in LISTENER_ATTRIBUTES)}, g.valid_from,
       d.snapshot_day AS valid_to, d.snapshot_day IS NULL AS is_current
FROM g LEFT JOIN days d ON d.k = g.last_k + 1
"""


def snapshot_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: rows, listeners, new, returning and gone listeners."""
    return ops.snapshot_growth(tables.listeners(spark, root))


SNAPSHOT_GROWTH_SQL = f"""
WITH {_DAYS_SQL},
p AS (SELECT DISTINCT listener_id, snapshot_day FROM listeners),
pk AS (SELECT p.listener_id, d.k FROM p JOIN days d USING (snapshot_day)),
f AS (SELECT listener_id, min(k) AS first_k FROM pk GROUP BY listener_id),
c AS (SELECT a.k, count(*) AS listeners,
             count(*) FILTER (WHERE a.k = f.first_k) AS new,
             count(*) FILTER (WHERE a.k > f.first_k AND b.listener_id IS NULL) AS returning
      FROM pk a JOIN f USING (listener_id) LEFT JOIN pk b ON b.listener_id = a.listener_id AND b.k = a.k - 1
      GROUP BY a.k),
gn AS (SELECT a.k + 1 AS k, count(*) AS gone FROM pk a
       WHERE NOT EXISTS (SELECT 1 FROM pk b WHERE b.listener_id = a.listener_id AND b.k = a.k + 1)
       GROUP BY a.k),
rw AS (SELECT snapshot_day, count(*) AS rows FROM listeners GROUP BY snapshot_day)
SELECT d.snapshot_day, rw.rows, coalesce(c.listeners, 0) AS listeners, coalesce(c.new, 0) AS new,
       coalesce(c.returning, 0) AS returning, coalesce(gn.gone, 0) AS gone
FROM days d JOIN rw USING (snapshot_day) LEFT JOIN c ON c.k = d.k LEFT JOIN gn ON gn.k = d.k
"""


def subscription_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Listeners moving between subscription types between snapshots."""
    return ops.subscription_transitions(tables.listeners(spark, root))


SUBSCRIPTION_TRANSITIONS_SQL = f"""
WITH {_DAYS_SQL},
t AS (SELECT listener_id, snapshot_day, {canonical_subscription()} AS t FROM listeners),
one AS (SELECT listener_id, snapshot_day, min(t) AS t FROM t GROUP BY listener_id, snapshot_day
        HAVING count(*) FILTER (WHERE t IS NULL) = 0 AND count(DISTINCT t) = 1)
SELECT d.prev_day, c.snapshot_day, p.t AS from_type, c.t AS to_type, count(*) AS listeners
FROM one c JOIN days d ON c.snapshot_day = d.snapshot_day
JOIN one p ON p.listener_id = c.listener_id AND p.snapshot_day = d.prev_day
WHERE p.t <> c.t GROUP BY ALL
"""


def spins_as_of_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily zip and subscription counts, each day joined to the snapshot in
    force that day.  The day-to-snapshot map is one row per batch day."""
    spins, listeners = tables.spins(spark, root), tables.listeners(spark, root)
    in_force = ops.snapshot_in_force(spins, listeners)
    snaps = listeners.select("listener_id", *LISTENER_ATTRIBUTES, "snapshot_day")
    plays = valid_plays(spins).join(in_force, "batch_day")
    joined = plays.join(dedupe_rows(snaps), ["listener_id", "snapshot_day"])
    return count_by(joined, ("batch_day", "zipcode", "subscription_type"), "spins")


SPINS_AS_OF_SNAPSHOT_SQL = """
WITH f AS (SELECT b.batch_day, max(s.snapshot_day) AS snapshot_day
           FROM (SELECT DISTINCT batch_day FROM spins) b
           JOIN (SELECT DISTINCT snapshot_day FROM listeners) s ON s.snapshot_day <= b.batch_day
           GROUP BY b.batch_day),
v AS (SELECT DISTINCT * FROM spins WHERE elapsed_seconds > 30),
l AS (SELECT DISTINCT * FROM listeners),
j AS (SELECT DISTINCT v.*, l.age, l.gender, l.subscription_type AS st, l.country, l.zipcode AS zc
      FROM v JOIN f USING (batch_day) JOIN l ON l.listener_id = v.listener_id AND l.snapshot_day = f.snapshot_day)
SELECT batch_day, zc AS zipcode, st AS subscription_type, count(*) AS spins FROM j GROUP BY ALL
"""


def delivery_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Report counts of delivered days that the latest listener snapshot would
    change, so that recipients can be sent corrections."""
    days = delivered_days(tables.deliveries(spark, root)).where("delivered").select(F.col("day").alias("batch_day"))
    keys, zero = ("batch_day", "zipcode", "subscription_type"), F.lit(0).cast("long")
    now = count_enriched(tables.spins(spark, root), tables.listeners(spark, root), keys)
    both = (spins_as_of_snapshot(spark, root).select(*keys, F.col("spins").alias("old_spins"), zero.alias("new_spins"))
            .unionByName(now.select(*keys, zero.alias("old_spins"), F.col("spins").alias("new_spins"))))
    return (both.join(days, "batch_day", "left_semi").groupBy(*keys)
            .agg(F.sum("old_spins").alias("old_spins"), F.sum("new_spins").alias("new_spins"))
            .withColumn("change", F.col("new_spins") - F.col("old_spins")).where("change <> 0"))


DELIVERY_CORRECTIONS_SQL = f"""
WITH o AS ({SPINS_AS_OF_SNAPSHOT_SQL}),
n AS (SELECT batch_day, zipcode, subscription_type, count(*) AS spins FROM ({ENRICHED_DATASET_SQL}) e GROUP BY ALL),
d AS (SELECT day FROM deliveries GROUP BY day HAVING bool_or(output = 'dataset') AND bool_or(output = 'counts_by_zip_sub')),
b AS (SELECT batch_day, zipcode, subscription_type, spins AS a, 0 AS z FROM o
      UNION ALL SELECT batch_day, zipcode, subscription_type, 0, spins FROM n)
SELECT batch_day, zipcode, subscription_type, CAST(sum(a) AS BIGINT) AS old_spins, CAST(sum(z) AS BIGINT) AS new_spins,
       CAST(sum(z) - sum(a) AS BIGINT) AS change
FROM b WHERE batch_day IN (SELECT day FROM d) GROUP BY ALL HAVING sum(z) <> sum(a)
"""


def subscription_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical subscription type of the latest snapshot: listeners,
    active listeners, plays and plays per active listener."""
    spins, listeners = tables.spins(spark, root), tables.listeners(spark, root)
    snap = latest_snapshot(listeners).withColumn("type", canon("subscription_type"))
    people = snap.groupBy("type").agg(F.count_distinct("listener_id").alias("listeners"))
    dataset = enriched_dataset(spins, listeners).withColumn("type", canon("subscription_type"))
    use = dataset.groupBy("type").agg(F.count_distinct("listener_id").alias("active"),
                                      F.count(F.lit(1)).alias("plays"))
    zero = F.lit(0).cast("long")
    return (people.join(use, people["type"].eqNullSafe(use["type"]), "left")
            .select(people["type"].alias("subscription_type"), "listeners",
                    F.coalesce("active", zero).alias("active"),
                    F.coalesce("plays", zero).alias("plays"))
            .withColumn("plays_per_active",
                        F.when(F.col("active") > 0, F.col("plays") / F.col("active"))))


SUBSCRIPTION_ENGAGEMENT_SQL = f"""
WITH snap AS (SELECT * FROM listeners WHERE snapshot_day = (SELECT max(snapshot_day) FROM listeners)),
p AS (SELECT {canonical_subscription()} AS t, count(DISTINCT listener_id) AS listeners FROM snap GROUP BY 1),
d AS (SELECT {canonical_subscription()} AS t, count(DISTINCT listener_id) AS active, count(*) AS plays
      FROM ({ENRICHED_DATASET_SQL}) x GROUP BY 1)
SELECT p.t AS subscription_type, p.listeners, coalesce(d.active, 0) AS active, coalesce(d.plays, 0) AS plays,
       CASE WHEN coalesce(d.active, 0) > 0 THEN d.plays / d.active END AS plays_per_active
FROM p LEFT JOIN d ON p.t IS NOT DISTINCT FROM d.t
"""


def refresh_dimension(snapshot: DataFrame, store: str, day, applied: set | None = None) -> bool:
    """Apply one full snapshot to the current-listener store, at most once
    per snapshot day.

    The store holds ``snapshots/snapshot_day=<day>`` folders and an
    ``applied`` log ``(snapshot_day, seq)``.  A day is applied only once its
    log row is committed, which happens after its folder is written, so a
    partly written folder is rewritten on the next attempt.  Returns whether
    the snapshot was applied.
    """
    spark = snapshot.sparkSession
    log_path = f"{store}/applied"
    done = applied if applied is not None else _applied_days(spark, log_path)
    day = F.lit(day).cast("date")
    day_value = spark.range(1).select(day.alias("d")).first()["d"]
    if day_value in {d for d, _ in done}:
        return False
    rows = snapshot.where(F.col("snapshot_day") == day).drop("snapshot_day")
    write_parquet(rows, f"{store}/snapshots/snapshot_day={day_value.isoformat()}", mode="overwrite")
    seq = max((s for _, s in done), default=0) + 1
    write_parquet(spark.createDataFrame([(day_value, seq)], "snapshot_day date, seq long"),
                  log_path, mode="append")
    done.add((day_value, seq))
    return True


def _applied_days(spark: SparkSession, log_path: str) -> set:
    if not path_exists(spark, log_path):
        return set()
    return {(r["snapshot_day"], r["seq"]) for r in spark.read.parquet(log_path).collect()}


def current_listeners(spark: SparkSession, store: str) -> DataFrame:
    """The snapshot applied last, with its day."""
    done = _applied_days(spark, f"{store}/applied")
    if not done:
        raise ValueError(f"no snapshot applied in {store}")
    day, _ = max(done, key=lambda x: x[1])
    return (spark.read.parquet(f"{store}/snapshots/snapshot_day={day.isoformat()}")
            .withColumn("snapshot_day", F.lit(day))
            .select(*LISTENER_COLUMNS))


def refresh_listeners(spark: SparkSession, root: str, store: str | None = None,
                      days: list | None = None) -> DataFrame:
    """Apply snapshots in turn (default: every snapshot day ascending, then the
    first again, which is ignored) and return the current table."""
    listeners = tables.listeners(spark, root)
    if days is None:
        known = [r["snapshot_day"] for r in
                 listeners.select("snapshot_day").distinct().orderBy("snapshot_day").collect()]
        days = known + known[:1]
    store = store or work_dir(spark, "listeners-store")
    applied = _applied_days(spark, f"{store}/applied")
    for day in days:
        refresh_dimension(listeners, store, day, applied)
    return current_listeners(spark, store)


REFRESH_LISTENERS_SQL = """
SELECT listener_id, age, gender, subscription_type, country, zipcode, snapshot_day
FROM listeners WHERE snapshot_day = (SELECT max(snapshot_day) FROM listeners)
"""


def upsert_listeners(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge snapshots in day order into a stored current-listener table.

    Each merge writes a new version folder (``v<n>``) of the table, read back
    for the next merge, and then logs ``(snapshot_day, version)`` in
    ``applied``.  A rerun on the same store starts from the last logged
    version and merges the days not yet logged, also one that landed late, so
    applying a snapshot again changes nothing and a run stopped mid-merge
    resumes cleanly.
    Writing each version cuts the lineage, so the plan stays one merge deep.
    """
    listeners = tables.listeners(spark, root)
    store = store or work_dir(spark, "listeners-upsert")
    log_path = f"{store}/applied"
    done = _applied_days(spark, log_path)
    merged, version = {day for day, _ in done}, max((v for _, v in done), default=0)
    schema = "listener_id bigint, age string, gender string, subscription_type string, " \
             "country string, zipcode int, last_seen date"
    current = spark.read.parquet(f"{store}/v{version}") if version else spark.createDataFrame([], schema)
    days = [r["snapshot_day"] for r in
            listeners.select("snapshot_day").distinct().orderBy("snapshot_day").collect()]
    for day in days:
        if day in merged:
            continue
        snap = listeners.where(F.col("snapshot_day") == F.lit(day))
        version += 1
        path = f"{store}/v{version}"
        write_parquet(ops.merge_snapshot(current, snap).repartition("listener_id"), path, mode="overwrite")
        write_parquet(spark.createDataFrame([(day, version)], "snapshot_day date, seq long"),
                      log_path, mode="append")
        current = spark.read.parquet(path)
    return current


UPSERT_LISTENERS_SQL = f"""
WITH m AS (SELECT listener_id, max(snapshot_day) AS d FROM listeners GROUP BY listener_id)
SELECT DISTINCT l.listener_id, {', '.join('l.' + a for a in LISTENER_ATTRIBUTES)}, l.snapshot_day AS last_seen
FROM listeners l JOIN m ON l.listener_id = m.listener_id AND l.snapshot_day = m.d
"""
