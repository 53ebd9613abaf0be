"""SQL fragments shared by the DuckDB statements beside the jobs."""

from __future__ import annotations

# A 36-character lower-case UUID, as job ids are written.
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def utc(expr: str) -> str:
    """ISO text with ``Z`` or without a zone, read as a UTC instant."""
    return (
        f"CASE WHEN regexp_full_match({expr}, "
        r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') "
        f"THEN try_cast(regexp_replace({expr}, 'Z$', '') || '+00:00' AS TIMESTAMPTZ) END"
    )


def last_set(col: str) -> str:
    return (f"arg_max({col}, {{'v': version, 'c': change_id}}) "
            f"FILTER (WHERE {col} IS NOT NULL)")


def utc_day(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


# Current record per job from the change log.
FOLD_CTE = f"""
fold AS (
  SELECT job_id,
         arg_max(status, {{'v': version, 'c': change_id}}) AS status,
         {last_set('file_name')} AS file_name,
         {last_set('file_size')} AS file_size,
         {last_set('input_key')} AS input_key,
         {utc(last_set('created_at'))} AS created_at,
         {utc(last_set('updated_at'))} AS updated_at,
         {last_set('run_id')} AS run_id,
         {last_set('error_message')} AS error_message,
         {last_set('output_key')} AS output_key,
         {last_set('record_count')} AS record_count
  FROM job_changes
  GROUP BY job_id
)"""

# One row per change_id.
CHANGES_CTE = """
changes AS (
  SELECT * FROM job_changes
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY job_id) = 1
)"""
