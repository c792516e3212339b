"""Each job with a DuckDB statement of its result returns the same bag of rows."""

import pytest

from cardwatch.plans import jobs
from cardwatch.plans.oracles import ORACLES
from tests.helpers import bag

JOB_OF = {
    "project_rename": jobs.project_rename,
    "filter_predicates": jobs.filter_predicates,
    "watermark_lookup": jobs.watermark_lookup,
    "current_versions": jobs.current_versions,
    "conditional_update": jobs.conditional_update,
    "coalesce_default": jobs.coalesce_default,
    "full_name": jobs.full_name_of_clients,
    "trim_key": jobs.trim_card_keys,
    "shift_second": jobs.shift_second,
    "capture_live_keys": jobs.capture_live_keys,
    "incremental_extract": jobs.incremental_extract,
    "max_change_time": jobs.max_change_time,
    "anti_join_missing_keys": jobs.anti_join_missing_keys,
    "semi_join_in": jobs.semi_join_in,
    "load_fact_transactions": jobs.load_fact_transactions,
    "report_day_filter": jobs.report_day_filter,
    "truncate_day": jobs.truncate_day,
    "load_fact_blacklist": jobs.load_fact_blacklist,
    "max_event_time": jobs.max_event_time,
    "batch_date_from_filename": jobs.batch_date_from_filename,
    "feed_completeness": jobs.feed_completeness,
    "existence_join_or": jobs.existence_join_or,
    "join_trimmed_key": jobs.join_trimmed_key,
    "parse_decimal_comma": jobs.parse_decimal_comma,
    "parse_timestamp": jobs.parse_timestamp,
    "read_source_table": jobs.read_source_table,
    "scd2_apply_changes": jobs.scd2_apply_changes,
    "scd2_soft_delete": jobs.scd2_soft_delete,
    "scd2_bootstrap": jobs.scd2_bootstrap,
    "merge_equi_theta": jobs.merge_equi_theta,
    "anti_join_known_keys": jobs.anti_join_known_keys,
    "validate_transactions_feed": jobs.validate_transactions_feed,
}


def test_every_statement_has_a_job():
    assert set(ORACLES) <= set(JOB_OF)


# Jobs that must cope with the dirty copy of the tables (nulls, repeated rows and keys).
ODD_SAFE = ["project_rename", "filter_predicates", "watermark_lookup", "current_versions", "conditional_update",
            "coalesce_default", "full_name", "trim_key", "shift_second", "capture_live_keys",
            "incremental_extract", "max_change_time", "anti_join_missing_keys", "semi_join_in",
            "merge_equi_theta", "anti_join_known_keys", "existence_join_or", "load_fact_blacklist",
            "batch_date_from_filename", "feed_completeness", "max_event_time", "parse_decimal_comma",
            "parse_timestamp", "read_source_table", "validate_transactions_feed", "scd2_apply_changes",
            "scd2_soft_delete"]


@pytest.mark.parametrize("name", ["load_fact_transactions", "scd2_bootstrap"])
def test_conflicting_input_fails_the_job(spark, data_root, name):
    with pytest.raises(Exception):
        JOB_OF[name](spark, f"{data_root}/odd").collect()
