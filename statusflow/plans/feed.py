"""Jobs over the raw feed: validation, routing flags and feed-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.functions.times import MICROS_PER_HOUR, floor_to
from statusflow.session import configure, work_path
from statusflow.sources import read_dead_letters, read_messages, read_taxi_logs, read_taxi_state
from statusflow.operators import profiles as PR
from statusflow.operators import saved_state as SS
from statusflow.operators import sketches as SK
from statusflow.operators import validation as V
from statusflow.operators.repair import repair_rejects
from statusflow.operators.validation import distinct_seq


def _messages(spark: SparkSession, table_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, table_dir)


def parse_status_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct message as a typed status event, or with its reject reason."""
    return V.parse_status_events(_messages(spark, table_dir))


def typed_taxi_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages converted to the typed (id, status) rows the windowed load writes."""
    return V.typed_taxi_rows(_messages(spark, table_dir))


def reject_unconvertible(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages that cannot become (id, status) rows, unchanged, with the reason: logged, and read back from the dead-letter output."""
    dead_letters = work_path(configure(spark), "reject_unconvertible")
    V.reject_unconvertible(_messages(spark, table_dir)).write.parquet(dead_letters)
    return V.log_rejects(spark.read.parquet(dead_letters))


def recover_rejected_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reports rejected only for the form of their time, as sent back to the feed; all other rejects are quarantined."""
    work = work_path(configure(spark), "recover_rejected_reports")
    rejects = repair_rejects(_messages(spark, table_dir)).checkpoint()
    names = ["taxi_id", "taxi_status", "status_time", "form", "payload"]
    rejects.where("repaired is not null").select("seq", *[f"repaired.{n}" for n in names]).write.parquet(f"{work}/feed")
    rejects.where("repaired is null").drop("repaired").write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/feed")


def reject_reason_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected messages per reason."""
    return PR.reject_reason_counts(V.parse_status_events(_messages(spark, table_dir)))


def classify_bad_marker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each message's text contains the bad marker."""
    return V.classify_bad_marker(_messages(spark, table_dir))


def flag_undecodable(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each payload is null or invalid UTF-8, with its bytes unchanged."""
    return V.flag_undecodable(_messages(spark, table_dir))


def status_time_epoch_millis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Device time text as fractional epoch milliseconds."""
    return V.status_time_epoch_millis(_messages(spark, table_dir))


def taxi_id_type_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.taxi_id_type_profile(_messages(spark, table_dir))


def status_time_format_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.status_time_format_profile(_messages(spark, table_dir))


def extra_field_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.extra_field_profile(_messages(spark, table_dir))


def payload_size_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.payload_size_profile(_messages(spark, table_dir))


def unknown_status_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.unknown_status_report(V.valid_events(_messages(spark, table_dir), columns=["taxi_id", "taxi_status"]))


def redelivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.redelivery_report(_messages(spark, table_dir))


def republished_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.republished_payloads(_messages(spark, table_dir))


def hourly_message_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    return PR.hourly_message_volume(_messages(spark, table_dir))


def dead_letter_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    configure(spark)
    return PR.dead_letter_summary(read_dead_letters(spark, table_dir))


def dead_letter_age_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Waiting time of dead letters per category, as of the topic's latest publish time."""
    configure(spark)
    return PR.dead_letter_age_report(read_dead_letters(spark, table_dir))


def seed_drift_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved state against each seeded taxi's first report, to judge restart quality."""
    events = V.valid_events(_messages(spark, table_dir), columns=["taxi_id", "taxi_status", "status_time"])
    return SS.seed_drift(read_taxi_state(spark, table_dir), events)


def taxi_logs_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    configure(spark)
    return PR.taxi_logs_profile(read_taxi_logs(spark, table_dir))


def validate_saved_state(spark: SparkSession, table_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Whether each saved state can seed a restart; those that can't are written,
    unchanged and with the reason, to ``quarantine_dir`` (a new folder if unset)."""
    configure(spark)
    state = read_taxi_state(spark, table_dir)
    SS.quarantined_state(state).write.parquet(quarantine_dir or work_path(spark, "saved_state_quarantine"))
    return SS.validate_saved_state(state)


def state_feed_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    events = V.valid_events(_messages(spark, table_dir), columns=["taxi_id", "status_time"])
    return SS.state_feed_coverage(read_taxi_state(spark, table_dir), events)


def future_dated_events(spark: SparkSession, table_dir: str, tolerance_seconds: int = 60) -> DataFrame:
    """Valid reports whose device time leads publish time by more than the tolerance."""
    ev = V.valid_events(_messages(spark, table_dir), columns=["taxi_id", "publish_time", "status_time"])
    lead = F.unix_micros("status_time") - F.unix_micros("publish_time")
    return ev.where(lead > F.lit(tolerance_seconds * 1_000_000)).select(
        "seq", "taxi_id", "publish_time", "status_time", lead.alias("lead_us")
    )


def late_report_share_hourly(spark: SparkSession, table_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Share of valid reports per publish hour that arrived more than 5 minutes late."""
    ev = V.valid_events(_messages(spark, table_dir), columns=["publish_time", "status_time"])
    lag = F.unix_micros("publish_time") - F.unix_micros("status_time")
    return ev.groupBy(floor_to("publish_time", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count("*").alias("reports"), F.count_if(lag > F.lit(late_after_seconds * 1_000_000)).alias("late")
    ).withColumn("late_share", F.col("late") / F.col("reports"))


def top_taxis_by_messages(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The k taxis with the most valid reports (ties by taxi id)."""
    ev = V.valid_events(_messages(spark, table_dir), columns=["taxi_id"])
    counts = ev.groupBy("taxi_id").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("taxi_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("taxi_id"))).cast("long").alias("rank"),
        "taxi_id",
        "messages",
    )


def approx_report_lag_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return SK.approx_lag_quantiles(V.valid_events(_messages(spark, table_dir), columns=["publish_time", "status_time"]))


def approx_heavy_hitter_taxis(spark: SparkSession, table_dir: str) -> DataFrame:
    return SK.heavy_hitters(V.valid_events(_messages(spark, table_dir), columns=["taxi_id"]).checkpoint(eager=True))


def sample_messages(spark: SparkSession, table_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of distinct messages."""
    m = distinct_seq(_messages(spark, table_dir).select("seq", "message_id", "publish_time", "payload"))
    return SK.hash_sample(m, fraction, seed)


# Reference SQL (DuckDB, tables as views under their names) for the queries
# above whose result plain SQL can state; the tests compare them.

FLAG_UNDECODABLE_SQL = """
SELECT DISTINCT seq, payload, (payload IS NULL OR try(decode(payload)) IS NULL) AS undecodable
FROM status_messages
"""

CLASSIFY_BAD_MARKER_SQL = """
SELECT DISTINCT seq, contains(try(decode(payload)), 'bad') AS has_marker
FROM status_messages
"""

REDELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, message_id, delivery_attempt FROM status_messages)
SELECT message_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       max(delivery_attempt) AS max_attempt
FROM d GROUP BY message_id HAVING count(*) >= 2
"""

REPUBLISHED_PAYLOADS_SQL = """
SELECT payload, count(DISTINCT message_id) AS messages, min(seq) AS first_seq
FROM status_messages WHERE payload IS NOT NULL
GROUP BY payload HAVING count(DISTINCT message_id) >= 2
"""

TAXI_LOGS_PROFILE_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT id) AS taxis,
       coalesce(status IN ('busy', 'available', 'idle'), false) AS known
FROM taxi_logs GROUP BY status
"""

# Payload validation as SQL: one row per distinct seq with the typed fields or
# the first failure.  A repeated field keeps its last value (json_each lists
# repeats in order).  DuckDB's JSON check also accepts a few non-strict forms
# the query rejects (trailing commas, NaN, Infinity), so this statement only
# stands for inputs without them, such as the feed tables here.
PARSE_STATUS_EVENTS_SQL = r"""
WITH m AS (SELECT DISTINCT seq, message_id, publish_time, payload FROM status_messages),
d AS (SELECT *, try(decode(payload)) AS txt FROM m),
b AS (SELECT *, CASE WHEN starts_with(txt, chr(65279)) THEN substr(txt, 2) ELSE txt END AS body FROM d),
j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS js FROM b),
o AS (SELECT seq, js FROM j WHERE json_type(js) = 'OBJECT'),
f AS (
  SELECT o.seq,
         max_by(e.value, e.id) FILTER (WHERE e.key = 'taxi_id') AS f_id,
         max_by(e.type, e.id) FILTER (WHERE e.key = 'taxi_id') AS t_id,
         max_by(e.value, e.id) FILTER (WHERE e.key = 'taxi_status') AS f_status,
         max_by(e.type, e.id) FILTER (WHERE e.key = 'taxi_status') AS t_status,
         max_by(e.value, e.id) FILTER (WHERE e.key = 'status_time') AS f_time,
         max_by(e.type, e.id) FILTER (WHERE e.key = 'status_time') AS t_time
  FROM o, json_each(o.js) AS e
  GROUP BY o.seq
),
c AS (
  SELECT j.seq, j.message_id, j.publish_time, j.txt, j.js, f.t_id, f.t_status, f.t_time,
         CASE
           WHEN f.t_id = 'BOOLEAN' THEN CASE WHEN CAST(f.f_id AS VARCHAR) = 'true' THEN 1 ELSE 0 END
           WHEN f.t_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(f.f_id AS VARCHAR) AS BIGINT)
           WHEN f.t_id = 'DOUBLE' AND NOT regexp_full_match(CAST(f.f_id AS VARCHAR), '-?[0-9]+')
                AND trunc(TRY_CAST(CAST(f.f_id AS VARCHAR) AS DOUBLE)) >= -9223372036854775808.0
                AND trunc(TRY_CAST(CAST(f.f_id AS VARCHAR) AS DOUBLE)) < 9223372036854775808.0
             THEN CAST(trunc(TRY_CAST(CAST(f.f_id AS VARCHAR) AS DOUBLE)) AS BIGINT)
           WHEN f.t_id = 'VARCHAR' AND regexp_full_match(json_extract_string(f.f_id, '$'), '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
             THEN TRY_CAST(trim(json_extract_string(f.f_id, '$'), E' \t\n\r\f\v') AS BIGINT)
         END AS id_value,
         CASE
           WHEN f.t_status = 'VARCHAR' THEN json_extract_string(f.f_status, '$')
           WHEN f.t_status = 'DOUBLE' THEN CAST(TRY_CAST(CAST(f.f_status AS VARCHAR) AS DOUBLE) AS VARCHAR)
           ELSE CAST(f.f_status AS VARCHAR)
         END AS status_value,
         CASE WHEN f.t_time = 'VARCHAR' THEN json_extract_string(f.f_time, '$') END AS time_text
  FROM j LEFT JOIN f ON j.seq = f.seq
),
p AS (
  SELECT *,
         regexp_full_match(time_text, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})') AS time_ok,
         regexp_extract(time_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})$',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'fr']) AS g
  FROM c
),
t AS (
  SELECT *,
         CASE WHEN time_ok AND TRY_CAST(g.y AS INT) >= 1 AND TRY_CAST(g.h AS INT) <= 23
                   AND TRY_CAST(g.mi AS INT) <= 59 AND TRY_CAST(g.s AS INT) <= 59
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', TRY_CAST(g.y AS INT), TRY_CAST(g.mo AS INT), TRY_CAST(g.d AS INT)), '%Y-%m-%d') AS TIMESTAMP)
                   + to_microseconds(((TRY_CAST(g.h AS BIGINT) * 60 + TRY_CAST(g.mi AS BIGINT)) * 60 + TRY_CAST(g.s AS BIGINT)) * 1000000
                                     + TRY_CAST(rpad(g.fr, 6, '0') AS BIGINT))
         END AS time_value
  FROM p
),
r AS (
  SELECT *,
         CASE
           WHEN txt IS NULL THEN 'undecodable'
           WHEN js IS NULL THEN 'malformed_json'
           WHEN json_type(js) <> 'OBJECT' OR coalesce(t_id, 'NULL') = 'NULL' OR coalesce(t_status, 'NULL') = 'NULL'
                OR coalesce(t_time, 'NULL') = 'NULL' THEN 'missing_field'
           WHEN id_value IS NULL OR t_status IN ('ARRAY', 'OBJECT') OR t_time <> 'VARCHAR' THEN 'bad_type'
           WHEN time_value IS NULL THEN 'bad_time'
         END AS reason
  FROM t
)
SELECT seq, message_id, publish_time,
       CASE WHEN reason IS NULL THEN id_value END AS taxi_id,
       CASE WHEN reason IS NULL THEN status_value END AS taxi_status,
       CASE WHEN reason IS NULL THEN time_value END AS status_time,
       reason
FROM r
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH events AS ({PARSE_STATUS_EVENTS_SQL})
SELECT reason, count(*) AS messages FROM events WHERE reason IS NOT NULL GROUP BY reason
"""

TOP_TAXIS_BY_MESSAGES_SQL = f"""
WITH events AS ({PARSE_STATUS_EVENTS_SQL}),
c AS (SELECT taxi_id, count(*) AS messages FROM events WHERE reason IS NULL GROUP BY taxi_id)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, taxi_id) AS BIGINT) AS rank, taxi_id, messages
FROM c ORDER BY messages DESC, taxi_id LIMIT 10
"""

LATE_REPORT_SHARE_HOURLY_SQL = f"""
WITH events AS ({PARSE_STATUS_EVENTS_SQL}),
h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS hour_start, count(*) AS reports,
         count(*) FILTER (WHERE epoch_us(publish_time) - epoch_us(status_time) > 300000000) AS late
  FROM events WHERE reason IS NULL GROUP BY 1
)
SELECT hour_start, reports, late, late / reports AS late_share FROM h
"""

FUTURE_DATED_EVENTS_SQL = f"""
WITH events AS ({PARSE_STATUS_EVENTS_SQL})
SELECT seq, taxi_id, publish_time, status_time, epoch_us(status_time) - epoch_us(publish_time) AS lead_us
FROM events
WHERE reason IS NULL AND epoch_us(status_time) - epoch_us(publish_time) > 60000000
"""

VALIDATE_SAVED_STATE_SQL = r"""
WITH p AS (
  SELECT taxi_id, status,
         regexp_full_match(status_time, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})') AS ok,
         regexp_extract(status_time, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})$',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS g
  FROM taxi_state
), t AS (
  SELECT taxi_id, status,
         CASE WHEN ok AND TRY_CAST(g.y AS INT) >= 1 AND TRY_CAST(g.h AS INT) <= 23
                   AND TRY_CAST(g.mi AS INT) <= 59 AND TRY_CAST(g.s AS INT) <= 59
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', TRY_CAST(g.y AS INT), TRY_CAST(g.mo AS INT), TRY_CAST(g.d AS INT)), '%Y-%m-%d') AS TIMESTAMP)
                   + to_microseconds(((TRY_CAST(g.h AS BIGINT) * 60 + TRY_CAST(g.mi AS BIGINT)) * 60 + TRY_CAST(g.s AS BIGINT)) * 1000000
                                     + TRY_CAST(rpad(g.f, 6, '0') AS BIGINT))
         END AS since
  FROM p
)
SELECT taxi_id, since,
       CASE WHEN since IS NULL THEN 'bad_time'
            WHEN status NOT IN ('busy', 'available', 'idle') THEN 'unknown_status' END AS reason,
       since IS NOT NULL AS usable
FROM t
"""
