"""DuckDB reference queries for the payroll entry points."""

from tillworks.sql_fragments import (
    procedure_calls_subquery,
    rounded_quotient,
    surrogate_key,
)

_CHANGED_RATES = rf"""
elements AS (
    SELECT call_no, element.id AS position, element.value AS element
    FROM (FROM {procedure_calls_subquery("update_employees_rate")}
          WHERE CASE WHEN json_valid(input_json) THEN json_type(input_json) = 'ARRAY' END),
         json_each(input_json) element),
percents AS (
    SELECT element ->> 'employee_id' AS id,
           list((element ->> 'rate_change')::BIGINT ORDER BY call_no, position) AS percents
    FROM elements
    WHERE json_type(element, 'employee_id') = 'VARCHAR'
      AND regexp_full_match(element ->> 'rate_change', '-?\d{{1,9}}')
    GROUP BY ALL),
steps AS (
    SELECT id, name, rate AS old_rate, rate::BIGINT AS rate, 0::BIGINT AS n_changes,
           coalesce(percents, []) AS remaining
    FROM employees LEFT JOIN percents USING (id)
    UNION ALL
    SELECT id, name, old_rate, if(proposed > 2147483647, rate, proposed),
           n_changes + if(proposed > 2147483647, 0, 1), remaining[2:]
    FROM (SELECT *, if(rate IS NULL, NULL, (greatest(rate * (100 + remaining[1]), 50000) + 50) // 100) AS proposed
          FROM steps WHERE len(remaining) > 0)),
changed AS (SELECT * EXCLUDE (remaining) FROM steps WHERE len(remaining) = 0)"""

_SETTINGS = f"settings AS (FROM {procedure_calls_subquery('set_rate')} WHERE employee_id IS NOT NULL AND rate IS NOT NULL)"

_CLOSURES = f"""
closure_calls AS (
    SELECT call_id, called_at, project_id, estimated_time,
           CASE WHEN id IS NULL THEN 'unknown_project'
                WHEN NOT is_active OR call_no > min(call_no) OVER (PARTITION BY project_id) THEN 'already_closed'
                ELSE 'closed' END AS outcome
    FROM {procedure_calls_subquery("close_project")} LEFT JOIN projects ON id = project_id),
closures AS (FROM closure_calls WHERE outcome = 'closed')"""

_BONUSES = """
bonuses AS (
    SELECT DISTINCT project_id, employee_id, called_at::DATE AS work_date, least(share, 16)::INTEGER AS work_hours
    FROM (SELECT project_id, called_at,
                 3 * (estimated_time - coalesce(sum(work_hours), 0))
                     // nullif(4 * count(DISTINCT employee_id), 0) AS share
          FROM closures JOIN work_logs USING (project_id) GROUP BY project_id, called_at, estimated_time)
    JOIN work_logs USING (project_id) WHERE share >= 1 AND employee_id IS NOT NULL)"""


def _indexed_rates_sql(source: str) -> str:
    """Build a subquery that adds ``new_rate`` and ``n_raises`` to ``source`` for one round of rate indexation."""
    return f"""(
        SELECT *, if(lifted * n >= total, {rounded_quotient("lifted * 105", "100")}, lifted) AS new_rate,
               if(below, 1, 0) + if(lifted * n >= total, 1, 0) AS n_raises
        FROM (SELECT *, rate * n < total AS below,
                     if(below, {rounded_quotient("rate::BIGINT * 107", "100")}, rate) AS lifted
              FROM (SELECT *, sum(rate) OVER () AS total, count(rate) OVER () AS n FROM {source})))"""


def _merged_employees_sql(employees: str) -> str:
    return f"""
        SELECT coalesce(id, employee_id) AS employee_id, coalesce(new_name, name) AS name,
               coalesce(new_rate, rate) AS rate,
               CASE WHEN id IS NULL THEN 'inserted' WHEN new_rate IS NULL THEN 'kept' ELSE 'updated' END AS action
        FROM {employees} FULL JOIN (
            SELECT employee_id, last(rate ORDER BY call_no) AS new_rate,
                   last(employee_name ORDER BY call_no) FILTER (employee_name IS NOT NULL) AS new_name
            FROM settings GROUP BY ALL) ON id = employee_id"""


def _rate_history_sql(employees: str, settings: str = "settings") -> str:
    return f"""
        SELECT {surrogate_key("rate_history", "employee_id", "version")} AS id, * FROM (
            SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY call_no)::INTEGER AS version,
                   rate, from_date
            FROM (FROM (SELECT id AS employee_id, 0 AS call_no, rate, DATE '2020-12-26' AS from_date
                        FROM {employees} WHERE rate IS NOT NULL
                        UNION ALL SELECT employee_id, call_no, rate, called_at::DATE FROM {settings})
                  QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY employee_id ORDER BY call_no)))"""


def _entry_outcomes_sql(projects: str) -> str:
    return f"""
        SELECT call_id, employee_id, project_id, work_date, work_hours,
               CASE WHEN NOT is_active THEN 'project_closed'
                    WHEN work_hours NOT BETWEEN 1 AND 24 THEN 'invalid_hours' ELSE 'accepted' END AS outcome,
               CASE WHEN outcome = 'accepted' THEN coalesce(
                   work_hours > 16 OR work_date NOT BETWEEN called_at::DATE - 7 AND called_at::DATE, false)
               END AS required_review
        FROM {procedure_calls_subquery("log_work")} LEFT JOIN {projects} ON id = project_id"""


def _salaries_sql(work_logs: str, employees: str) -> str:
    return f"""
        SELECT employee_id, name AS employee_name, worked_hours,
               ((4 * worked_hours + greatest(worked_hours - 160, 0))::DECIMAL(24,0) * rate * 0.25)::DECIMAL(28,2)
                   AS salary
        FROM (SELECT employee_id, sum(work_hours)::BIGINT AS worked_hours FROM {work_logs}
              WHERE NOT required_review AND NOT is_paid AND date_trunc('month', work_date) = DATE '2023-10-01'
              GROUP BY ALL)
        JOIN {employees} ON id = employee_id"""


RATES_AFTER_PERCENT_CHANGES = f"""
WITH RECURSIVE {_CHANGED_RATES}
SELECT id AS employee_id, old_rate, rate::INTEGER AS rate, n_changes FROM changed"""

HISTORY_OF_PERCENT_CHANGES = rf"""
WITH RECURSIVE {_CHANGED_RATES},
times AS (
    SELECT element ->> 'employee_id' AS id, called_at,
           row_number() OVER (PARTITION BY element ->> 'employee_id' ORDER BY call_no DESC, position DESC) - 1
               AS n_after,
           row_number() OVER (ORDER BY call_no, position) AS change_no
    FROM elements JOIN {procedure_calls_subquery("update_employees_rate")} USING (call_no)
    WHERE json_type(element, 'employee_id') = 'VARCHAR'
      AND regexp_full_match(element ->> 'rate_change', '-?\d{{1,9}}')),
results AS (
    SELECT steps.id AS employee_id, change_no AS call_no, rate::INTEGER AS rate, called_at
    FROM steps JOIN times ON steps.id = times.id AND len(remaining) = n_after WHERE rate IS NOT NULL)
{_rate_history_sql("employees", "results")}"""

REPLAYED_RATE_HISTORY = rf"""
WITH RECURSIVE {_CHANGED_RATES}, {_SETTINGS},
events AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY called_at, call_id, position) AS event_no
    FROM (SELECT employee_id AS id, called_at, call_id, 0 AS position, proc_name, rate::BIGINT AS amount FROM settings
          UNION ALL
          SELECT element ->> 'employee_id', called_at, call_id, position, proc_name, (element ->> 'rate_change')::BIGINT
          FROM elements JOIN {procedure_calls_subquery("update_employees_rate")} USING (call_no)
          WHERE json_type(element, 'employee_id') = 'VARCHAR'
            AND regexp_full_match(element ->> 'rate_change', '-?\d{{1,9}}'))),
played AS (
    SELECT id, 0::BIGINT AS event_no, 'opening' AS cause, rate::BIGINT AS rate, DATE '2020-12-26' AS from_date
    FROM employees FULL JOIN (SELECT DISTINCT id FROM events) USING (id)
    UNION ALL
    SELECT id, event_no, proc_name,
           CASE WHEN proc_name = 'set_rate' THEN amount WHEN rate IS NULL OR proposed > 2147483647 THEN rate
                ELSE proposed END, called_at::DATE
    FROM (SELECT e.*, rate, (greatest(rate * (100 + amount), 50000) + 50) // 100 AS proposed
          FROM played p JOIN events e ON e.id = p.id AND e.event_no = p.event_no + 1)),
indexed AS {_indexed_rates_sql("(SELECT id, max(event_no) AS last_no, arg_max(rate, event_no) AS rate FROM played GROUP BY id)")},
changes AS (
    SELECT *, lag(rate) OVER (PARTITION BY id ORDER BY event_no) AS old_rate
    FROM (FROM played UNION ALL
          SELECT id, last_no + unnest([1, 2]), 'indexing_salary', unnest([lifted, new_rate]), DATE '2023-11-01'
          FROM indexed)
    QUALIFY rate IS DISTINCT FROM old_rate)
SELECT id AS employee_id, row_number() OVER (PARTITION BY id ORDER BY event_no)::INTEGER AS version, cause, old_rate,
       rate, from_date
FROM changes"""

INDEXED_RATES = f"""
SELECT id AS employee_id, rate AS old_rate, new_rate AS rate, n_raises FROM {_indexed_rates_sql("employees")}"""

RATES_INDEXED_UNTIL_DOUBLED = f"""
WITH RECURSIVE states AS (
    SELECT id, rate AS old_rate, rate::BIGINT AS rate, 0 AS n_double_raises, 0 AS n_rounds,
           count(rate) OVER () = 0 AS done
    FROM employees
    UNION ALL
    SELECT id, old_rate, new_rate, n_double_raises + if(n_raises = 2, 1, 0), n_rounds + 1,
           n_rounds = 29 OR sum(new_rate) OVER () >= 2 * sum(old_rate) OVER ()
    FROM {_indexed_rates_sql("(FROM states WHERE NOT done)")})
SELECT id AS employee_id, old_rate, rate, n_double_raises, n_rounds FROM states WHERE done"""

MERGED_EMPLOYEES = f"WITH {_SETTINGS} {_merged_employees_sql('employees')}"

OPENING_RATE_HISTORY = f"""
SELECT {surrogate_key("rate_history", "employees.id", "1")} AS id, employees.id AS employee_id, 1 AS version, rate,
       DATE '2020-12-26' AS from_date
FROM employees WHERE rate IS NOT NULL"""

RATE_HISTORY = f"WITH {_SETTINGS} {_rate_history_sql('employees')}"

CLOSURE_OUTCOMES = f"""
WITH {_CLOSURES}
SELECT call_id, project_id, outcome, if(outcome = 'unknown_project', NULL, false) AS is_active FROM closure_calls"""

PROJECT_BONUSES = f"WITH {_CLOSURES}, {_BONUSES} FROM bonuses"

WORK_ENTRY_OUTCOMES = _entry_outcomes_sql("projects")

REPLAYED_PROJECTS = f"""
WITH {_CLOSURES},
entries AS (
    SELECT e.project_id, employee_id, work_hours,
           coalesce(NOT is_active OR work_hours NOT BETWEEN 1 AND 24 OR c.called_at < e.called_at
                    OR (c.called_at = e.called_at AND c.call_id < e.call_id), false) AS refused
    FROM {procedure_calls_subquery("log_work")} e JOIN projects ON id = e.project_id LEFT JOIN closures c ON id = c.project_id),
hours AS (
    SELECT project_id, employee_id, work_hours FROM work_logs
    UNION ALL SELECT project_id, employee_id, work_hours FROM entries WHERE NOT refused),
totals AS (
    SELECT id, estimated_time,
           (SELECT called_at FROM closures WHERE project_id = id) AS closed_at,
           (SELECT count(*) FROM entries WHERE project_id = id AND NOT refused) AS n_accepted,
           (SELECT count(*) FROM entries WHERE project_id = id AND refused) AS n_refused,
           (SELECT coalesce(sum(work_hours), 0)::BIGINT FROM hours WHERE project_id = id) AS logged_hours,
           (SELECT count(DISTINCT employee_id) FROM hours WHERE project_id = id) AS team_size
    FROM projects)
SELECT id AS project_id, closed_at, n_accepted, n_refused, logged_hours, team_size,
       if(closed_at IS NULL OR estimated_time IS NULL OR team_size = 0, 0,
          least(16, greatest(0, 3 * (estimated_time - logged_hours) // (4 * team_size))))::INTEGER AS bonus_hours
FROM totals"""

MONTH_SALARIES = f"{_salaries_sql('work_logs', 'employees')} ORDER BY employee_name"

MONTH_PAYOUTS = f"""
SELECT *, DATE '2023-10-01' AS period_start, DATE '2023-10-31' AS period_end
FROM ({_salaries_sql("work_logs", "employees")}) WHERE salary IS NOT NULL"""

MONTH_END_EMPLOYEES = f"""
WITH RECURSIVE {_CHANGED_RATES}, {_SETTINGS}, {_CLOSURES}, {_BONUSES},
indexed AS (SELECT id, name, new_rate AS rate FROM {_indexed_rates_sql("changed")}),
closed_projects AS (SELECT id, if(id IN (SELECT project_id FROM closures), false, is_active) AS is_active
                    FROM projects),
final_logs AS (
    SELECT employee_id, work_date, work_hours, required_review, is_paid FROM work_logs
    UNION ALL SELECT employee_id, work_date, work_hours, false, false FROM bonuses
    UNION ALL SELECT employee_id, work_date, work_hours, required_review, false
              FROM ({_entry_outcomes_sql("closed_projects")}) WHERE outcome = 'accepted'),
final_employees AS (SELECT employee_id AS id, name, rate FROM ({_merged_employees_sql("indexed")})),
history AS ({_rate_history_sql("indexed")})
SELECT e.id AS employee_id, name AS employee_name, rate,
       (SELECT count(*) FROM history h WHERE h.employee_id = e.id) AS n_history_rows, worked_hours, salary
FROM final_employees e LEFT JOIN ({_salaries_sql("final_logs", "final_employees")}) s ON s.employee_id = e.id"""

BEST_PROJECT_WORKERS = """
SELECT project_id,
       row_number() OVER (PARTITION BY project_id ORDER BY hours DESC NULLS FIRST, name)::INTEGER AS place,
       name AS employee_name, hours AS total_work_hours
FROM (SELECT project_id, name, sum(work_hours)::BIGINT AS hours
      FROM work_logs JOIN employees ON id = employee_id WHERE project_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3"""

PAY_AT_HISTORICAL_RATES = f"""
WITH {_SETTINGS},
priced AS (
    SELECT w.employee_id, work_date, work_hours::BIGINT AS hours,
           coalesce((SELECT arg_max(s.rate, call_no) FROM settings s
                     WHERE s.employee_id = w.employee_id AND s.called_at::DATE <= w.work_date),
                    if(w.work_date >= DATE '2020-12-26', e.rate, NULL)) AS day_rate,
           coalesce((SELECT arg_max(s.rate, call_no) FROM settings s WHERE s.employee_id = w.employee_id), e.rate)
               AS latest_rate
    FROM work_logs w LEFT JOIN employees e ON id = w.employee_id
    WHERE NOT required_review AND NOT is_paid
      AND w.employee_id IS NOT NULL AND work_date IS NOT NULL AND work_hours IS NOT NULL)
SELECT employee_id, date_trunc('month', work_date)::DATE AS month_start, sum(hours)::BIGINT AS worked_hours,
       sum(hours * day_rate)::BIGINT AS historical_pay, sum(hours * latest_rate)::BIGINT AS latest_rate_pay
FROM priced WHERE day_rate IS NOT NULL GROUP BY ALL"""

PROJECT_BUDGET_BURN = """
WITH running AS (
    SELECT project_id, work_date,
           sum(coalesce(work_hours, 0)) OVER (PARTITION BY project_id ORDER BY work_date) AS so_far
    FROM work_logs WHERE work_date IS NOT NULL)
SELECT p.id AS project_id, estimated_time, coalesce(sum(work_hours), 0)::BIGINT AS logged_hours,
       coalesce(sum(work_hours::BIGINT * rate), 0)::BIGINT AS labour_cost,
       count(DISTINCT employee_id) AS team_size,
       (SELECT min(r.work_date) FROM running r WHERE r.project_id = p.id AND so_far > estimated_time) AS overrun_date
FROM projects p LEFT JOIN work_logs w ON w.project_id = p.id LEFT JOIN employees e ON e.id = employee_id
GROUP BY p.id, estimated_time"""
