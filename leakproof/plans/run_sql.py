"""Plain SQL statements of the run-log checks, for DuckDB over ``run_events``.

They state the rules with ordinary window functions over each run in seq
order, independently of the Spark plans (which compare with per-run minima),
and the tests compare the two.
"""

RUN_EVENT_CHECK_SQL = r"""
WITH r AS (SELECT * FROM run_events),
checks AS (
  SELECT seq, event_id, [
    CASE WHEN schema_version IS DISTINCT FROM '1.0' THEN 'version' END,
    CASE WHEN NOT coalesce(regexp_full_match(event_id, '[A-Za-z0-9][A-Za-z0-9._-]*'), false)
           OR NOT coalesce(regexp_full_match(agent_run_id, '[A-Za-z0-9][A-Za-z0-9._-]*'), false)
         THEN 'id' END,
    CASE WHEN NOT coalesce(regexp_full_match(timestamp_utc,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})'), false)
           OR try_cast(timestamp_utc AS TIMESTAMPTZ) IS NULL THEN 'timestamp' END,
    CASE WHEN event_type IS NULL
           OR event_type NOT IN ('started', 'completed', 'failed', 'interrupted', 'correction', 'reviewed')
           OR status IS NULL
           OR status NOT IN ('started', 'completed', 'failed', 'interrupted', 'corrected', 'reviewed')
           OR requested_reasoning IS NULL
           OR requested_reasoning NOT IN ('not_applicable', 'none', 'minimal', 'low', 'medium', 'high', 'xhigh', 'max')
           OR (supervisor_decision IS NOT NULL AND supervisor_decision NOT IN
               ('accept', 'reject', 'change', 'continue', 'stop', 'freeze', 'pending'))
         THEN 'enum' END,
    CASE WHEN coalesce(parent_task, '') = '' OR coalesce(agent_name, '') = ''
           OR coalesce(requested_model, '') = '' OR coalesce(task_type, '') = ''
           OR coalesce(scope_summary, '') = '' THEN 'blank' END,
    CASE WHEN supervisor_decision IS NOT NULL
           AND event_type IN ('started', 'completed', 'failed', 'interrupted') THEN 'decision' END,
    CASE WHEN len(list_filter(coalesce(files_changed, []), lambda p: starts_with(p, '/') OR starts_with(p, '\')
           OR regexp_matches(p, '^[A-Za-z]:'))) > 0 THEN 'path' END,
    CASE WHEN duration_seconds < 0 THEN 'duration' END
  ] AS rules
  FROM r
)
SELECT seq, event_id, rule FROM (SELECT seq, event_id, unnest(rules) AS rule FROM checks)
WHERE rule IS NOT NULL
"""

RUN_LIFECYCLE_CHECK_SQL = """
WITH k AS (
  SELECT agent_run_id, seq, event_id,
    CASE WHEN event_type = 'started' THEN 'start'
         WHEN event_type IN ('completed', 'failed', 'interrupted') THEN 'end'
         WHEN event_type = 'reviewed' THEN 'review' END AS kind
  FROM run_events
),
c AS (
  SELECT *,
    coalesce(sum(CASE WHEN kind = 'start' THEN 1 ELSE 0 END) OVER w, 0) AS starts_before,
    coalesce(sum(CASE WHEN kind = 'end' THEN 1 ELSE 0 END) OVER w, 0) AS ends_before,
    coalesce(sum(CASE WHEN kind = 'review' THEN 1 ELSE 0 END) OVER w, 0) AS reviews_before
  FROM k WHERE kind IS NOT NULL
  WINDOW w AS (PARTITION BY agent_run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT agent_run_id, seq, event_id, rule FROM (
  SELECT agent_run_id, seq, event_id, unnest([
    CASE WHEN kind = 'start' AND starts_before > 0 THEN 'second_start' END,
    CASE WHEN kind IN ('end', 'review') AND starts_before = 0 THEN 'no_start' END,
    CASE WHEN kind = 'end' AND ends_before > 0 THEN 'second_terminal' END,
    CASE WHEN kind = 'review' AND ends_before = 0 THEN 'review_before_end' END,
    CASE WHEN kind = 'review' AND reviews_before > 0 THEN 'second_review' END
  ]) AS rule FROM c
) WHERE rule IS NOT NULL
"""

RUN_DURATIONS_SQL = r"""
WITH t AS (
  SELECT *, try_cast(timestamp_utc AS TIMESTAMPTZ) AS ts FROM run_events
  WHERE regexp_full_match(timestamp_utc,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
),
t2 AS (SELECT * FROM t WHERE ts IS NOT NULL),
s AS (
  SELECT agent_run_id, count(*) AS n, min(agent_name) AS agent_name, min(task_type) AS task_type,
         min(parent_task) AS parent_task, min(ts) AS start_time
  FROM t2 WHERE event_type = 'started' GROUP BY agent_run_id
)
SELECT e.agent_run_id, e.seq, s.agent_name, s.task_type, s.parent_task, e.event_type,
       s.start_time, e.ts AS end_time,
       greatest(epoch_us(e.ts) - epoch_us(s.start_time), 0) / 1e6 AS duration_seconds
FROM t2 e JOIN s ON e.agent_run_id = s.agent_run_id AND s.n = 1
WHERE e.event_type IN ('completed', 'failed', 'interrupted', 'reviewed')
"""

RUN_LOG_AUDIT_SQL = f"""
SELECT seq, event_id, rule FROM ({RUN_EVENT_CHECK_SQL})
UNION ALL
SELECT seq, event_id, rule FROM ({RUN_LIFECYCLE_CHECK_SQL})
UNION ALL
SELECT seq, event_id, 'duplicate_event_id' AS rule FROM (
  SELECT seq, event_id, min(seq) OVER (PARTITION BY event_id) AS first_seq FROM run_events
) WHERE seq > first_seq
"""
