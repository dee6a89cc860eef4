"""The task log: parsing raw log lines, folding them into a task history,
and producing the events a split writes.

A log line is ``yyyy-MM-dd HH:mm:ss.SSS [thread] LEVEL logger - message``;
task messages are ``[TASK][START|COMPLETE|FAILED] key=value | key=value ...``.
Error messages can spill over following lines that carry no prefix; such a
continuation line belongs to the nearest earlier line of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsort.functions.ordering import last_marker_at_or_before
from labsort.functions.text import iso_local_text_sql, raw
from labsort.sources.tables import one_copy

LINE_START = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"
EVENT_LINE = (r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] +(\S+) +(\S+) - "
              r"\[TASK\]\[(START|COMPLETE|FAILED)\] ?(.*)\z")
# Keys whose value runs to the end of the message (it may hold " | ").
TRAILING_KEYS = ("errorMessage", "sampleErrors")

EVENT_SCHEMA = (
    "log_file STRING, line_no BIGINT, logged_at TIMESTAMP_NTZ, level STRING, event STRING, task_id STRING, "
    "batch STRING, status STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, duration_ms BIGINT, "
    "sample_total BIGINT, sample_normal BIGINT, sample_empty BIGINT, sample_failed BIGINT, "
    "output_path STRING, error_message STRING, sample_errors STRING")

EVENT_COLUMNS = [
    "log_file", "line_no", "logged_at", "level", "event", "task_id", "batch", "status", "start_time",
    "end_time", "duration_ms", "sample_total", "sample_normal", "sample_empty", "sample_failed",
    "output_path", "error_message", "sample_errors",
]


def _value(key: str) -> str:
    """Value of ``key`` among the message's leading ``key=value`` parts."""
    return (f"substr(try_element_at(filter(__pairs, p -> startswith(p, '{key}=')), 1), "
            f"{len(key) + 2})")


def join_continuations(lines: DataFrame) -> DataFrame:
    """Event-candidate lines with their continuation lines appended.

    Returns ``(log_file, line_no, text)`` for lines that start with a
    date-time, and ``orphans``: continuation lines with no line above them.
    """
    distinct = one_copy(lines.select("log_file", "line_no", "line"))
    marked = last_marker_at_or_before(distinct, ["log_file"], "line_no",
                                      F.expr(f"line RLIKE {raw(LINE_START)}"), "__head")
    heads = marked.filter("line_no = __head").select("log_file", "line_no", "line")
    tails = (marked.filter("__head IS NOT NULL AND line_no != __head")
             .groupBy("log_file", "__head")
             .agg(F.expr("array_join(transform(sort_array(collect_list(struct(line_no, line))), x -> x.line), "
                         "'\n') AS __more"))
             .withColumnRenamed("__head", "line_no"))
    texts = heads.join(tails, ["log_file", "line_no"], "left").selectExpr(
        "log_file", "line_no", "IF(__more IS NULL, line, concat(line, '\n', __more)) AS text")
    orphans = marked.filter("__head IS NULL").selectExpr("log_file", "line_no", "line AS text")
    return texts, orphans


def parse_events(texts: DataFrame) -> DataFrame:
    """Typed event columns for each line text, plus ``__ok`` (a usable event)."""
    def g(i: int) -> str:
        return f"regexp_extract(text, {raw(EVENT_LINE)}, {i})"

    parsed = texts.selectExpr(
        "log_file", "line_no", "text", f"text RLIKE {raw(EVENT_LINE)} AS __match",
        f"{g(1)} AS __ts", f"{g(3)} AS __level", f"{g(5)} AS __event", f"{g(6)} AS __msg")
    trailing = " OR ".join(f"startswith(p, '{k}=')" for k in TRAILING_KEYS)
    parsed = parsed.withColumn("__parts", F.expr(r"split(__msg, r' \| ', -1)")).withColumn(
        "__cut", F.expr(f"array_position(transform(__parts, p -> {trailing}), true)"))
    parsed = parsed.selectExpr(
        "*",
        "IF(__cut = 0, __parts, slice(__parts, 1, __cut - 1)) AS __pairs",
        "IF(__cut = 0, NULL, array_join(slice(__parts, __cut, size(__parts) - __cut + 1), ' | ')) AS __tail")
    tail_key = "substring_index(__tail, '=', 1)"
    tail_value = "substr(__tail, instr(__tail, '=') + 1)"
    out = parsed.selectExpr(
        "log_file", "line_no", "text",
        "try_cast(__ts AS TIMESTAMP_NTZ) AS logged_at", "__level AS level", "__event AS event",
        f"{_value('taskId')} AS task_id", f"{_value('zipName')} AS batch", f"{_value('status')} AS status",
        f"try_cast({_value('startTime')} AS TIMESTAMP_NTZ) AS start_time",
        f"try_cast({_value('endTime')} AS TIMESTAMP_NTZ) AS end_time",
        f"try_cast({_value('durationMs')} AS BIGINT) AS duration_ms",
        f"try_cast({_value('sampleTotal')} AS BIGINT) AS sample_total",
        f"try_cast({_value('sampleNormal')} AS BIGINT) AS sample_normal",
        f"try_cast({_value('sampleEmpty')} AS BIGINT) AS sample_empty",
        f"try_cast({_value('sampleFailed')} AS BIGINT) AS sample_failed",
        f"{_value('outputZipPath')} AS output_path",
        f"IF({tail_key} = 'errorMessage', {tail_value}, NULL) AS error_message",
        f"IF({tail_key} = 'sampleErrors', {tail_value}, NULL) AS sample_errors",
        "__match AS __match")
    return out.withColumn("__ok", F.expr("__match AND task_id IS NOT NULL AND logged_at IS NOT NULL"))


def ingest_task_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines into ``(events, quarantine)``.

    Repeated ``(log_file, line_no)`` rows count once.  The quarantine holds
    lines that are not task events (including cut-off event lines without a
    task id) and continuation lines with no line above them.
    """
    texts, orphans = join_continuations(lines)
    parsed = parse_events(texts)
    events = parsed.filter("__ok").select(*EVENT_COLUMNS)
    rejected = parsed.filter("NOT __ok").selectExpr(
        "log_file", "line_no", "text", "IF(__match, 'missing_task_id', 'not_a_task_event') AS reason")
    quarantine = rejected.unionByName(orphans.withColumn("reason", F.lit("orphan_continuation")))
    return events, quarantine


def task_history(events: DataFrame) -> DataFrame:
    """One row per task; its latest event (by time, file, line) sets the status."""
    order = "logged_at, log_file, line_no"

    def latest(cond: str, fields: str) -> str:
        return f"max(IF({cond}, struct({order}, {fields}), NULL))"

    done_fields = ("start_time, end_time, duration_ms, sample_total, sample_normal, sample_empty, "
                   "sample_failed, output_path")
    started = latest("event = 'START'", "start_time")
    completed = latest("event = 'COMPLETE'", done_fields)
    ended = latest("event IN ('COMPLETE', 'FAILED')", "end_time")
    failed = latest("event = 'FAILED'", "error_message")
    per_task = events.groupBy("task_id").agg(
        F.expr(f"{latest('true', 'event, batch, status')} AS __last"),
        F.expr(f"{started} AS __start"), F.expr(f"{completed} AS __done"),
        F.expr(f"{ended} AS __end"), F.expr(f"{failed} AS __failed"),
        F.expr("count(1) AS events"))
    return per_task.selectExpr(
        "task_id", "__last.batch AS batch",
        "coalesce(__start.start_time, __done.start_time) AS start_time", "__end.end_time AS end_time",
        """CASE __last.event WHEN 'START' THEN 'RUNNING' WHEN 'COMPLETE' THEN __last.status
           ELSE 'FAILED' END AS status""",
        "__done.duration_ms AS duration_ms", "__done.sample_total AS sample_total",
        "__done.sample_normal AS sample_normal", "__done.sample_empty AS sample_empty",
        "__done.sample_failed AS sample_failed", "__done.output_path AS output_path",
        "__failed.error_message AS error_message", "events")


def running_batches(history: DataFrame) -> DataFrame:
    """Batches whose latest task (by start time, ties by task id) has not ended."""
    return (history.groupBy("batch").agg(F.expr("max(struct(start_time, task_id, status)).status AS status"))
            .filter("status = 'RUNNING'").select("batch"))


def recent_tasks(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tasks with the latest start time (null last), ties by task id."""
    top = history.orderBy(F.col("start_time").desc_nulls_last(), F.col("task_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("start_time").desc_nulls_last(), F.col("task_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "task_id", "batch", "status", "start_time", "end_time")


def daily_task_stats(history: DataFrame) -> DataFrame:
    """Tasks, samples and mean duration per start day and status."""
    return (history.filter("start_time IS NOT NULL")
            .groupBy(F.expr("to_date(start_time) AS day"), "status")
            .agg(F.expr("count(1) AS tasks"), F.expr("CAST(sum(coalesce(sample_total, 0)) AS BIGINT) AS samples"),
                 F.expr("CAST(avg(timestampdiff(MICROSECOND, start_time, end_time) / 1000.0D) AS DOUBLE) AS mean_duration_ms")))


def rerun_batches(attempts: DataFrame) -> DataFrame:
    """Batches split more than once, with failed and still-running attempts."""
    return (attempts.groupBy("batch").agg(
        F.expr("count(1) AS attempts"), F.expr("count_if(error_message IS NOT NULL) AS failed_attempts"),
        F.expr("count_if(ended_at IS NULL) AS running_attempts"),
        F.expr("min(started_at) AS first_started_at"), F.expr("max(started_at) AS last_started_at"))
        .filter("attempts > 1"))


def reconcile_task_log(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Attempts against logged tasks: missing on either side, or disagreeing."""
    a = attempts.selectExpr("task_id", "batch AS __a_batch", "error_message IS NOT NULL AS attempt_failed",
                            "true AS __a")
    h = history.selectExpr("task_id", "batch AS __h_batch", "status AS log_status", "true AS __h")
    joined = a.join(h, "task_id", "full_outer")
    return joined.selectExpr(
        "task_id", "coalesce(__a_batch, __h_batch) AS batch",
        "__a IS NOT NULL AS in_attempts", "__h IS NOT NULL AS in_log",
        "attempt_failed", "log_status",
        "coalesce(attempt_failed = (log_status = 'FAILED'), false) AS agrees")


def _text(x: str) -> str:
    """String concatenation prints null as the word ``null``."""
    return f"coalesce(CAST({x} AS STRING), 'null')"


def start_message_sql() -> str:
    s = iso_local_text_sql("start_time")
    return (f"concat('[TASK][START] taskId=', {_text('task_id')}, ' | zipName=', {_text('batch')}, "
            f"' | zipSizeBytes=', {_text('size_bytes')}, ' | startTime=', {_text(s)})")


def start_events(runs: DataFrame) -> DataFrame:
    """START events of tasks about to run: ``task_id, batch, size_bytes, start_time``."""
    return runs.selectExpr("task_id", "batch", "1 AS seq", "'START' AS event", "'INFO' AS level",
                           f"{start_message_sql()} AS message")


def record_tasks(outcomes: DataFrame) -> DataFrame:
    """START, then COMPLETE (INFO/WARN) or FAILED (ERROR), per batch outcome."""
    s = iso_local_text_sql("start_time")
    e = iso_local_text_sql("end_time")
    nul = _text
    complete = (f"concat('[TASK][COMPLETE] taskId=', {nul('task_id')}, ' | zipName=', {nul('batch')}, "
                f"' | status=', {nul('status')}, ' | startTime=', {nul(s)}, ' | endTime=', {nul(e)}, "
                f"' | durationMs=', {nul('duration_ms')}, ' | orderCount=', {nul('order_count')}, "
                f"' | sampleTotal=', {nul('sample_total')}, ' | sampleNormal=', {nul('sample_normal')}, "
                f"' | sampleEmpty=', {nul('sample_empty')}, ' | sampleFailed=', {nul('sample_failed')}, "
                f"IF(output_path IS NULL, '', concat(' | outputZipPath=', output_path)), "
                f"IF(coalesce(size(sample_errors), 0) > 0, "
                f"concat(' | sampleErrors=', array_join(sample_errors, '; ')), ''))")
    failed = (f"concat('[TASK][FAILED] taskId=', {nul('task_id')}, ' | zipName=', {nul('batch')}, "
              f"' | endTime=', {nul(e)}, ' | errorMessage=', {nul('error_message')})")
    events = (f"array(struct(1 AS seq, 'START' AS event, 'INFO' AS level, {start_message_sql()} AS message), "
              f"IF(status = 'FAILED', struct(2 AS seq, 'FAILED' AS event, 'ERROR' AS level, {failed} AS message), "
              f"struct(2 AS seq, 'COMPLETE' AS event, IF(status = 'PARTIAL_SUCCESS', 'WARN', 'INFO') AS level, "
              f"{complete} AS message)))")
    return outcomes.select("task_id", "batch", F.expr(f"inline({events})"))
