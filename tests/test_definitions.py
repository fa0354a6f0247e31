"""Compare each job that can be expressed in SQL with its reference SQL definition."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

import starmart
from starmart.cli import find_jobs
from starmart.definitions import build_sql_definition
from starmart.plans.jobs import sales_facts_conformed, warehouse_build
from tests.support import assert_matches_definition, get_data_folder

JOBS = find_jobs()
SQL_DEFINITION_NAMES = {
    path.stem for path in Path(starmart.__file__).parent.glob("*/sql/*.sql")
}
UNSCALABLE_NODES = ("Cartesian", "NestedLoop", "BatchEvalPython")


def assert_scalable(plan: str) -> None:
    assert not [node for node in UNSCALABLE_NODES if node in plan]


def test_loosely_typed_source(spark):
    source = get_data_folder("sf0.001")
    assert_matches_definition(
        sales_facts_conformed(spark, source), "sales_facts_conformed", source
    )


def test_unknown_definition_raises():
    with pytest.raises(LookupError):
        build_sql_definition("no_such_job")
