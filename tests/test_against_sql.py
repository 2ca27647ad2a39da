"""Check entry points against their reference SQL, where it exists, on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from almoner import crosscheck
from almoner.catalog import entry_points
from almoner.operators.lookups import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from tests.comparing import assert_same_rows, run_reference_query

ENTRY_POINTS = entry_points()

# These two assign IDs to new rows in an unspecified order, so their reference SQL omits record_id.
SQL_NAME_OVERRIDES = {
    "load_beneficiaries": "kept_applicants",
    "register_upsert": "merged_register",
}
ENTRY_POINTS_WITH_SQL = [
    name
    for name in ENTRY_POINTS
    if crosscheck.has_sql_query(SQL_NAME_OVERRIDES.get(name, name))
]

# The edge-case dataset also exercises the large-table code paths, with a non-UTC session time zone.
SPARK_CONF_BY_DATASET = {
    "medium_dir": {},
    "empty_dir": {},
    "awkward_dir": {
        BROADCAST_LIMIT_SETTING: "-1",
        HOT_KEY_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}


def compare(session, name, data_dir, settings):
    for key, value in settings.items():
        session.conf.set(key, value)
    result = ENTRY_POINTS[name](session, data_dir)
    if name in SQL_NAME_OVERRIDES:
        result = result.drop("record_id")
    assert_same_rows(
        result.toArrow(),
        run_reference_query(data_dir, SQL_NAME_OVERRIDES.get(name, name)),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each is too small to use all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare,
            spark.newSession(),
            case["name"],
            request.getfixturevalue(case["folder"]),
            SPARK_CONF_BY_DATASET[case["folder"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_entry_point_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
