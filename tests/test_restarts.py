"""Test that jobs are atomic when interrupted and idempotent when rerun."""

import pytest

from tests.statements import REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    get_table_fingerprints,
    stopping_at_version,
)
from tillworks.cafe import jobs as cafe_jobs
from tillworks.delivery import jobs as delivery_jobs
from tillworks.payroll import jobs as payroll_jobs

# Together, these jobs cover every step that modifies a stored table.
JOBS = [
    cafe_jobs.cafe_warehouse_build,
    payroll_jobs.payroll_month_end_run,
    payroll_jobs.payroll_call_replay,
    payroll_jobs.payroll_rate_replay,
    payroll_jobs.update_employees_rate,
    payroll_jobs.indexing_salary,
    payroll_jobs.pay_month_salary,
    delivery_jobs.delivery_schema_migration,
    delivery_jobs.delivery_live_lookups,
    delivery_jobs.delivery_order_mart,
    delivery_jobs.partition_user_logs,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_is_atomic_and_idempotent(
    spark, job, awkward_dir, warehouse, warehouse_dir
):
    with stopping_at_version(1):
        job(spark, awkward_dir, warehouse_dir)
    assert get_table_fingerprints(warehouse) == {}

    job(spark, awkward_dir, warehouse_dir)
    after_restart = get_table_fingerprints(warehouse)
    assert_matches_sql(
        job(spark, awkward_dir, warehouse_dir), awkward_dir, REFERENCE_SQL[job]
    )
    assert get_table_fingerprints(warehouse) == after_restart
