"""The job catalog and the command line."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from centerline.catalog import JOBS
from centerline.cli import job_arguments
from centerline.plans.report_run import RunOptions


def test_every_job_takes_spark_and_a_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters.values())
        assert params[0].name == "spark" and params[1].default is inspect.Parameter.empty, name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name


def test_parameters_take_the_types_that_jobs_expect():
    assert job_arguments(JOBS["upload_preview"], {"n": "20"}) == {"n": 20}
    assert job_arguments(JOBS["cgm_report_run"], {"test_mode": "false", "cc": "7"}) == {
        "opts": RunOptions(test_mode=False, cc="7")}
    for wrong in ({"test_mode": "maybe"}, {"color": "red"}):
        with pytest.raises(ValueError):
            job_arguments(JOBS["cgm_report_run"], wrong)
