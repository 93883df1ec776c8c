"""The daily delivery job, its backfill, and the files recipients receive.

For each batch day the job builds the enriched dataset, refuses to deliver it
when it has fewer rows than a minimum, writes it and its zip-code and
subscription report as single gzip TSV files under ``yyyy/MM/dd/``, and only
then logs both outputs.  A day whose two outputs are logged is skipped; a day
stopped between its two writes is redone from scratch.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.activity import calendar
from playlake.operators.core import enriched_dataset, sort_report
from playlake.operators.quality import FailedValidationError, delivered_days, require_min_rows
from playlake.plans.reports import (ENRICHED_DATASET_SQL, REPORT_KEYS,
                                   zip_subscription_report)
from playlake.session import path_exists, remove_folder, work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_delivery_tsv, write_parquet

DATASET_OUTPUT, REPORT_OUTPUT = "dataset", "counts_by_zip_sub"
OUTPUTS = (DATASET_OUTPUT, REPORT_OUTPUT)
DELIVERED_DATASET_COLUMNS = ("listener_id", "artist_id", "artist_name", "track_id", "track_title",
                             "date_time", "elapsed_seconds", "play_source", "age", "gender",
                             "subscription_type", "country", "zipcode")
LOG_SCHEMA = "day date, output string, n_rows bigint, written_at timestamp"
DEFAULT_DAY = "2019-02-08"


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def output_path(out_root: str, day, output: str) -> str:
    d = _as_date(day)
    return f"{out_root.rstrip('/')}/{d:%Y/%m/%d}/{output}"


class DeliveryLog:
    """The log of delivered outputs: an optional read-only history (such as
    the ``deliveries`` table) plus the Parquet table this job appends to."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark, self.path, self.history = spark, path, history

    def frame(self) -> DataFrame:
        parts = [self.history.select("day", "output", "n_rows", "written_at")] if self.history is not None else []
        if path_exists(self.spark, self.path):
            parts.append(self.spark.read.schema(LOG_SCHEMA).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def delivered(self) -> set[dt.date]:
        """Days with every output logged; repeated log rows count once."""
        rows = delivered_days(self.frame(), OUTPUTS).where("delivered").select("day").collect()
        return {r["day"] for r in rows}

    def record(self, day, counts: dict[str, int]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(_as_date(day), out, int(n), now) for out, n in counts.items()]
        write_parquet(self.spark.createDataFrame(rows, LOG_SCHEMA), self.path, mode="append")


def stage_datasets(dataset: DataFrame, days: list[dt.date], path: str) -> DataFrame:
    """Write the enriched dataset of ``days`` to the new folder ``path``,
    partitioned by batch day, and return it read back.

    The written table cuts the lineage: the gate count and both deliveries
    read it instead of re-running the join, and a lost executor costs no
    recomputation of finished days.
    """
    wanted = dataset.where(F.col("batch_day").isin(days))
    write_parquet(wanted, path, partition_by=("batch_day",))
    return dataset.sparkSession.read.schema(wanted.schema).parquet(path)


def deliver_days(spark: SparkSession, spins: DataFrame, listeners: DataFrame, log: DeliveryLog,
                 out_root: str, days: list, min_rows: int = 100,
                 parallel_days: int = 8) -> tuple[list[dict], dict[dt.date, DataFrame]]:
    """Deliver each of ``days`` unless already delivered.

    The pending days' datasets are built in one distributed job and staged in
    a folder of this run outside ``out_root``, which goes when the run ends;
    then up to ``parallel_days`` days write their files concurrently (a
    single-file write that cannot be joined in place occupies one task, so
    concurrent days keep the cluster busy), and each day is logged as soon as
    both of its files are written.

    Returns one status dict per day -- ``skipped``, ``missing`` (no spins),
    ``failed`` (below ``min_rows``; nothing written) or ``delivered`` -- and
    the reports of the delivered days.
    """
    days = [_as_date(d) for d in days]
    done = log.delivered()
    pending = [d for d in days if d not in done]
    results = {d: {"day": d, "status": "skipped", "dataset_rows": None, "report_rows": None} for d in days}
    if not pending:
        return [results[d] for d in days], {}
    staging = work_dir(spark, "staging")
    try:
        reports = _deliver_pending(spark, spins, listeners, log, out_root, pending, min_rows, parallel_days,
                                   staging, results)
    finally:
        remove_folder(spark, staging)
    return [results[d] for d in days], reports


def _deliver_pending(spark: SparkSession, spins: DataFrame, listeners: DataFrame, log: DeliveryLog, out_root: str,
                     pending: list[dt.date], min_rows: int, parallel_days: int, staging: str,
                     results: dict[dt.date, dict]) -> dict[dt.date, DataFrame]:
    """Stage, check and deliver ``pending``; sets their ``results``."""
    staged = stage_datasets(enriched_dataset(spins, listeners), pending, staging)
    counts = {r["batch_day"]: r["n"] for r in
              staged.groupBy("batch_day").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Only days without dataset rows need the (cheap) check for landed spins.
    empty = [d for d in pending if d not in counts]
    landed = set(counts) | ({r["batch_day"] for r in spins.where(F.col("batch_day").isin(empty))
                             .select("batch_day").distinct().collect()} if empty else set())
    ready = []
    for d in pending:
        if d not in landed:
            results[d] = {"day": d, "status": "missing", "dataset_rows": None, "report_rows": None}
            continue
        try:
            require_min_rows(counts.get(d, 0), min_rows)
            ready.append(d)
        except FailedValidationError as short:
            results[d] = {"day": d, "status": "failed", "dataset_rows": short.n_rows, "report_rows": None}

    def deliver(d):
        report = deliver_one(staged.where(F.col("batch_day") == F.lit(d)), out_root, d)
        return d, report, report.count()

    failures, reports = [], {}
    if ready:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_days, len(ready)))) as pool:
            futures = {pool.submit(deliver, d): d for d in ready}
            for fut in as_completed(futures):
                if fut.exception() is not None:
                    failures.append((futures[fut], fut.exception()))
                    continue
                d, reports[futures[fut]], n_report = fut.result()
                log.record(d, {DATASET_OUTPUT: counts.get(d, 0), REPORT_OUTPUT: n_report})
                results[d] = {"day": d, "status": "delivered", "dataset_rows": counts.get(d, 0),
                              "report_rows": n_report}
    if failures:
        # Days that finished are logged; a rerun redoes only the failed ones.
        day, exc = min(failures, key=lambda f: f[0])
        raise RuntimeError(f"delivery failed for {len(failures)} day(s), first {day}") from exc
    return reports


def deliver_one(day_rows: DataFrame, out_root: str, day) -> DataFrame:
    """Write one day's two files (overwriting any partial earlier attempt)
    and return the report.

    The report is small (one row per zip code and subscription type); it is
    computed once and kept in the shared checkpoint folder, so writing and
    counting it do not re-read the day's dataset.
    """
    write_delivery_tsv(day_rows.select(*DELIVERED_DATASET_COLUMNS),
                       output_path(out_root, day, DATASET_OUTPUT))
    report = zip_subscription_report(day_rows).checkpoint(eager=True)
    write_delivery_tsv(report, output_path(out_root, day, REPORT_OUTPUT), order_by=REPORT_KEYS)
    return report


def daily_delivery(spark: SparkSession, root: str, day=DEFAULT_DAY, min_rows: int = 100,
                   out_root: str | None = None) -> DataFrame:
    """Deliver one batch day and return its report (zip code, subscription
    type, plays) in delivery order.

    Raises ``FailedValidationError`` before writing anything when the day's
    dataset has fewer than ``min_rows`` rows.
    """
    spins, listeners = tables.spins(spark, root), tables.listeners(spark, root)
    out_root = out_root or work_dir(spark, "delivery")
    log = DeliveryLog(spark, f"{out_root}/_delivery_log", tables.deliveries(spark, root))
    results, reports = deliver_days(spark, spins, listeners, log, out_root, [day], min_rows)
    status, d = results[0], _as_date(day)
    if status["status"] in ("failed", "missing"):
        raise FailedValidationError(status["dataset_rows"] or 0, min_rows)
    if d in reports:
        return sort_report(reports[d], REPORT_KEYS)
    return zip_subscription_report(enriched_dataset(spins.where(F.col("batch_day") == F.lit(d)), listeners))


def delivery_backfill(spark: SparkSession, root: str, start="2019-02-01", end="2019-02-14",
                      min_rows: int = 100, out_root: str | None = None) -> DataFrame:
    """Run the daily delivery for every day of ``start..end`` and return one
    status row per day."""
    spins, listeners = tables.spins(spark, root), tables.listeners(spark, root)
    out_root = out_root or work_dir(spark, "backfill")
    log = DeliveryLog(spark, f"{out_root}/_delivery_log", tables.deliveries(spark, root))
    days = [r["day"] for r in calendar(spark, start, end).collect()]
    results, _ = deliver_days(spark, spins, listeners, log, out_root, days, min_rows)
    return spark.createDataFrame(
        [(r["day"], r["status"], r["dataset_rows"], r["report_rows"]) for r in results],
        "day date, status string, dataset_rows bigint, report_rows bigint")


def _day_dataset(spark: SparkSession, root: str, day) -> DataFrame:
    spins = tables.spins(spark, root).where(F.col("batch_day") == F.lit(_as_date(day)))
    return enriched_dataset(spins, tables.listeners(spark, root))


def dataset_tsv_lines(spark: SparkSession, root: str, day=DEFAULT_DAY,
                      out_root: str | None = None) -> DataFrame:
    """Write one day's dataset file and return its lines as read back."""
    path = output_path(out_root or work_dir(spark, "dataset-file"), day, DATASET_OUTPUT)
    write_delivery_tsv(_day_dataset(spark, root, day).select(*DELIVERED_DATASET_COLUMNS), path)
    header = "\t".join(DELIVERED_DATASET_COLUMNS)
    return spark.read.text(path).select((F.col("value") == F.lit(header)).alias("is_header"),
                                        F.col("value").alias("line"))


def report_tsv_lines(spark: SparkSession, root: str, day=DEFAULT_DAY,
                     out_root: str | None = None) -> DataFrame:
    """Write one day's report file and return its numbered lines.

    The file is one gzip member, which Spark cannot split: one task reads it
    front to back, so its row ids are the line positions.
    """
    path = output_path(out_root or work_dir(spark, "report-file"), day, REPORT_OUTPUT)
    write_delivery_tsv(zip_subscription_report(_day_dataset(spark, root, day)), path,
                       order_by=REPORT_KEYS)
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().cast("int").alias("line_no"),
                        F.col("value").alias("line"))


def ingest_day(df: DataFrame, target: str, day) -> None:
    """Land the rows of one batch day in that day's partition of ``target``,
    replacing what the partition held, also by nothing; other partitions stay."""
    rows = df.where(F.col("batch_day") == F.lit(_as_date(day))).select(*tables.SPIN_COLUMNS).drop("batch_day")
    write_parquet(rows, f"{target}/batch_day={_as_date(day).isoformat()}", mode="overwrite")


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The play table that :func:`ingest_day` keeps."""
    return spark.read.schema(tables.SPIN_SCHEMA).parquet(target).select(*tables.SPIN_COLUMNS)


def ingest_days(spark: SparkSession, root: str, days=("2019-02-08", "2019-02-09", "2019-02-08"),
                target: str | None = None) -> DataFrame:
    """Load each listed day in turn into a day-partitioned play table and
    return the table; reloading a day replaces it."""
    target = target or work_dir(spark, "landed-spins")
    spins = tables.spins(spark, root)
    for day in days:
        ingest_day(spins, target, day)
    if not path_exists(spark, target):
        return spins.limit(0)
    return read_landed(spark, target)


def scan_day_range(spark: SparkSession, root: str, start="2019-02-07", end="2019-02-11",
                   target: str | None = None) -> DataFrame:
    """Plays of a range of batch days read from a day-partitioned layout.

    Without ``target`` the range's spins are first landed in ``batch_day=``
    folders of a new one.  Reading prunes folders, so days of an existing
    ``target`` outside the range are never read.
    """
    if target is None:
        target = work_dir(spark, "by-day")
        wanted = tables.between_days(tables.spins(spark, root), start, end)
        write_parquet(wanted, target, partition_by=("batch_day",))
    return tables.between_days(read_landed(spark, target), start, end)


def _day_dataset_sql(day: str) -> str:
    return f"SELECT * FROM ({ENRICHED_DATASET_SQL}) e WHERE batch_day = DATE '{day}'"


DAILY_DELIVERY_SQL = f"""
SELECT zipcode, subscription_type, count(*) AS spins FROM ({_day_dataset_sql(DEFAULT_DAY)}) d
GROUP BY ALL ORDER BY zipcode NULLS FIRST, subscription_type NULLS FIRST
"""

DELIVERY_BACKFILL_SQL = f"""
WITH d AS (SELECT CAST(x AS DATE) AS day
           FROM range(DATE '2019-02-01', DATE '2019-02-14' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
done AS (SELECT day FROM deliveries GROUP BY day
         HAVING count(*) FILTER (WHERE output = 'dataset') > 0
            AND count(*) FILTER (WHERE output = 'counts_by_zip_sub') > 0),
landed AS (SELECT DISTINCT batch_day AS day FROM spins),
ds AS (SELECT batch_day AS day, count(*) AS n, count(DISTINCT (zipcode, subscription_type)) AS r
       FROM ({ENRICHED_DATASET_SQL}) e GROUP BY batch_day)
SELECT d.day,
       CASE WHEN done.day IS NOT NULL THEN 'skipped' WHEN landed.day IS NULL THEN 'missing'
            WHEN coalesce(ds.n, 0) < 100 THEN 'failed' ELSE 'delivered' END AS status,
       CASE WHEN done.day IS NULL AND landed.day IS NOT NULL THEN coalesce(ds.n, 0) END AS dataset_rows,
       CASE WHEN done.day IS NULL AND landed.day IS NOT NULL AND coalesce(ds.n, 0) >= 100 THEN ds.r END AS report_rows
FROM d LEFT JOIN done ON d.day = done.day LEFT JOIN landed ON d.day = landed.day
LEFT JOIN ds ON d.day = ds.day
"""


def _tsv_text(col: str) -> str:
    return f"coalesce(regexp_replace({col}, '[\\t\\r\\n\\x00]', ' ', 'g'), '')"


def _tsv_num(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


_DATASET_LINE = " || chr(9) || ".join(
    _tsv_text(c) if c in ("artist_name", "track_title", "play_source", "age", "gender",
                          "subscription_type", "country")
    else (f"coalesce(strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '')"
          if c == "date_time" else _tsv_num(c))
    for c in DELIVERED_DATASET_COLUMNS)

DATASET_TSV_LINES_SQL = f"""
SELECT true AS is_header, '{chr(9).join(DELIVERED_DATASET_COLUMNS)}' AS line
UNION ALL
SELECT false, {_DATASET_LINE} FROM ({_day_dataset_sql(DEFAULT_DAY)}) d
"""

REPORT_TSV_LINES_SQL = f"""
SELECT 0 AS line_no, 'zipcode' || chr(9) || 'subscription_type' || chr(9) || 'spins' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY zipcode NULLS FIRST, subscription_type NULLS FIRST) AS INTEGER),
       {_tsv_num('zipcode')} || chr(9) || {_tsv_text('subscription_type')} || chr(9) || CAST(spins AS VARCHAR)
FROM (SELECT zipcode, subscription_type, count(*) AS spins
      FROM ({_day_dataset_sql(DEFAULT_DAY)}) d GROUP BY ALL) r
"""

INGEST_DAYS_SQL = f"""
SELECT {', '.join(tables.SPIN_COLUMNS)} FROM spins
WHERE batch_day IN (DATE '2019-02-08', DATE '2019-02-09')
"""

SCAN_DAY_RANGE_SQL = f"""
SELECT {', '.join(tables.SPIN_COLUMNS)} FROM spins
WHERE batch_day BETWEEN DATE '2019-02-07' AND DATE '2019-02-11'
"""


REPORT_SCHEMA = "zipcode int, subscription_type string, spins bigint"


def read_delivered(spark: SparkSession, out_root: str, start, end, output: str = REPORT_OUTPUT) -> DataFrame:
    """Data lines of one delivered output over the days ``start..end`` of a
    ``yyyy/MM/dd/<output>`` layout, with the day read from each file's path.

    Only the folders of days in the range are listed; a day that was never
    delivered is simply absent.  Returns ``(day, line)``, header lines left out.
    """
    first, last = _as_date(start), _as_date(end)
    paths = [output_path(out_root, first + dt.timedelta(days=i), output)
             for i in range((last - first).days + 1)]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "day date, line string")
    day_pattern = r"/(\d{4})/(\d{2})/(\d{2})/" + output + "/"
    lines = spark.read.text(paths).select(F.col("value").alias("line"),
                                          F.col("_metadata.file_path").alias("file"))
    day = F.make_date(*[F.regexp_extract("file", day_pattern, i).cast("int") for i in (1, 2, 3)])
    header = "\t".join(REPORT_KEYS + ("spins",) if output == REPORT_OUTPUT else DELIVERED_DATASET_COLUMNS)
    return lines.where(F.col("line") != F.lit(header)).select(day.alias("day"), "line")


def read_delivered_reports(spark: SparkSession, out_root: str, start, end) -> DataFrame:
    """Delivered zip-code and subscription reports of ``start..end`` as typed
    rows ``(day, zipcode, subscription_type, spins)``; an empty field reads
    as null."""
    fields = F.split("line", "\t", -1)
    text = fields.getItem(1)
    return read_delivered(spark, out_root, start, end, REPORT_OUTPUT).select(
        "day", fields.getItem(0).try_cast("int").alias("zipcode"),
        F.when(text != "", text).alias("subscription_type"),
        fields.getItem(2).try_cast("bigint").alias("spins"))
