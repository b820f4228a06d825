"""Typing and checking landed text lines of the daily click-log files.

Every field arrives as text. A line is typed with the click-log schema when it
parses; otherwise it goes to a quarantine with the first failing column named
in its reason. Lines that repeat the header are dropped. All checks are
built-in expressions, evaluated inside the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schema import EVENT_COLUMNS

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
LANDING_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _clean(c: str) -> Column:
    """Trim surrounding white space; an empty field is NULL."""
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def parse_lines(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add typed columns, ``is_header`` and ``reject_reason`` (NULL for good lines).

    Output columns: source_file, line_no, the eight typed event columns,
    is_header, reject_reason, the eight fields as text, and the columns ``keep``.
    """
    cleaned = landing.select("source_file", "line_no", *keep, *[_clean(c).alias(c) for c in EVENT_COLUMNS])
    header = F.lit(True)
    for c in EVENT_COLUMNS:
        header = header & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    ts = F.try_to_timestamp(F.col("event_time"), F.lit("yyyy-MM-dd HH:mm:ss 'UTC'"))
    time_ok = F.col("event_time").rlike(TIME_PATTERN) & ts.isNotNull()
    pid = F.when(F.col("product_id").rlike(INTEGER_PATTERN), F.col("product_id").try_cast("long"))
    uid = F.when(F.col("user_id").rlike(INTEGER_PATTERN), F.col("user_id").try_cast("long"))
    price = F.when(F.col("price").rlike(DECIMAL_PATTERN), F.col("price").try_cast("double"))
    reason = (
        F.when(F.col("event_time").isNull(), F.lit("event_time: missing"))
        .when(~time_ok, F.lit("event_time: not a 'YYYY-MM-DD HH:MM:SS UTC' instant"))
        .when(F.col("event_type").isNull(), F.lit("event_type: missing"))
        .when(F.col("product_id").isNull(), F.lit("product_id: missing"))
        .when(pid.isNull(), F.lit("product_id: not a base-10 integer"))
        .when(F.col("price").isNotNull() & price.isNull(), F.lit("price: not a plain decimal number"))
        .when(F.col("user_id").isNotNull() & uid.isNull(), F.lit("user_id: not a base-10 integer"))
    )
    return cleaned.select(
        "source_file",
        "line_no",
        ts.alias("event_time"),
        F.col("event_type"),
        pid.alias("product_id"),
        F.col("category_code"),
        F.col("brand"),
        price.alias("price"),
        uid.alias("user_id"),
        F.col("user_session"),
        header.alias("is_header"),
        F.when(~header, reason).alias("reject_reason"),
        *[F.col(c).alias(f"raw_{c}") for c in EVENT_COLUMNS],
        *keep,
    )


TYPED_COLUMNS = ["source_file", "line_no"] + EVENT_COLUMNS


def good_lines(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines that parse, typed, repeats kept."""
    return parsed.where(~F.col("is_header") & F.col("reject_reason").isNull()).select(*TYPED_COLUMNS, *keep)


def quarantined_lines(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines that are neither header nor good: the text as landed (trimmed) and the reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", *[F.col(f"raw_{c}").alias(c) for c in EVENT_COLUMNS], "reject_reason", *keep
    )


def ingest(parsed: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write the quarantine and the typed good rows."""
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    good_lines(parsed).write.mode("overwrite").parquet(good_path)


def landing_date() -> Column:
    return F.to_date(F.regexp_extract("source_file", LANDING_DATE_PATTERN, 1))


def audited_lines(parsed: DataFrame) -> DataFrame:
    """What each line adds to its file's audit: header, rejected or late."""
    good = ~F.col("is_header") & F.col("reject_reason").isNull()
    return parsed.select(
        "source_file",
        "line_no",
        F.lit(1).alias("n"),
        F.col("is_header").cast("int").alias("h"),
        (~F.col("is_header") & F.col("reject_reason").isNotNull()).cast("int").alias("r"),
        (good & (F.to_date("event_time") < landing_date())).cast("int").alias("l"),
    )


def audit_of(lines: DataFrame, different: Column) -> DataFrame:
    """Sum ``n``, ``h``, ``r`` and ``l`` by file; ``different`` aggregates the number of different lines."""
    sums = lines.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum("h").cast("long").alias("header_lines"),
        F.sum("r").cast("long").alias("rejected_lines"),
        (F.sum("n") - different).cast("long").alias("repeated_lines"),
        F.sum("l").cast("long").alias("late_lines"),
    )
    counts = ["lines", "header_lines", "rejected_lines", "repeated_lines", "late_lines"]
    return sums.select("source_file", landing_date().alias("landing_date"), *counts)


def file_audit(parsed: DataFrame) -> DataFrame:
    """Per landed file: lines, header, rejected, repeated and late lines.

    Copies of a line share (source_file, line_no) and all values, so lines are
    first counted per (file, line number) and then per file; both aggregations
    combine map-side, so one very large file does not land in one task.
    """
    per_line = audited_lines(parsed).groupBy("source_file", "line_no").agg(*[F.sum(c).alias(c) for c in ("n", "h", "r", "l")])
    return audit_of(per_line, F.count("line_no"))


# What makes two deliveries of a line the same line.
SAME_LINE_SQL = r"""(
    SELECT DISTINCT regexp_replace(source_file, '_retry\.csv$', '.csv') AS source_file, line_no, event_time, event_type,
           product_id, category_code, brand, price, user_id, user_session
    FROM landing_events
  )"""


def _sql_parsed(lines: str = "landing_events") -> str:
    """Common table expressions that clean, type and judge the rows of ``lines``."""
    return r"""
WITH c AS (
  SELECT source_file, line_no,
    NULLIF(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '') AS event_time,
    NULLIF(regexp_replace(event_type, '^\s+|\s+$', '', 'g'), '') AS event_type,
    NULLIF(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS product_id,
    NULLIF(regexp_replace(category_code, '^\s+|\s+$', '', 'g'), '') AS category_code,
    NULLIF(regexp_replace(brand, '^\s+|\s+$', '', 'g'), '') AS brand,
    NULLIF(regexp_replace(price, '^\s+|\s+$', '', 'g'), '') AS price,
    NULLIF(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '') AS user_id,
    NULLIF(regexp_replace(user_session, '^\s+|\s+$', '', 'g'), '') AS user_session
  FROM """ + lines + r"""
),
p AS (
  SELECT *,
    COALESCE(event_time = 'event_time' AND event_type = 'event_type' AND product_id = 'product_id'
      AND category_code = 'category_code' AND brand = 'brand' AND price = 'price'
      AND user_id = 'user_id' AND user_session = 'user_session', false) AS is_header,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
         THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts,
    CASE WHEN regexp_full_match(product_id, '-?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS pid,
    CASE WHEN regexp_full_match(user_id, '-?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS pr
  FROM c
),
q AS (
  SELECT *, (NOT is_header AND ts IS NOT NULL AND event_type IS NOT NULL AND pid IS NOT NULL
             AND (price IS NULL OR pr IS NOT NULL) AND (user_id IS NULL OR uid IS NOT NULL)) AS good
  FROM p
)
"""


# Typed good lines of the landed files.
LANDING_TYPED_INGEST_SQL = _sql_parsed() + """
SELECT source_file, line_no, ts AS event_time, event_type, pid AS product_id, category_code, brand,
       pr AS price, uid AS user_id, user_session
FROM q WHERE good
"""

# Per landed file audit.
LANDING_FILE_AUDIT_SQL = _sql_parsed() + r"""
SELECT source_file, CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS landing_date,
       count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND NOT good) AS rejected_lines,
       count(*) - count(DISTINCT line_no) AS repeated_lines,
       count(*) FILTER (WHERE good AND CAST(ts AS DATE)
                        < CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS late_lines
FROM q GROUP BY source_file
"""

# The click log with every different good line of the landed files added once.
LANDED_LOG_LOAD_SQL = _sql_parsed(SAME_LINE_SQL) + """
SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session FROM shop_events
UNION ALL
SELECT timezone('UTC', ts), event_type, pid, category_code, brand, pr, uid, user_session FROM q WHERE good
"""
