"""Settings of the scheduled monthly run and lazy access to the input tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from growthwatch.operators.measures import headcount_values, monthly_values, with_company
from growthwatch.plans.monitor import MonitorPaths
from growthwatch.session import job_dir
from growthwatch.sources.tables import read_table


@dataclass(frozen=True)
class RunParams:
    """The month being measured and the moment the run happens."""

    start: str
    end: str
    run_ts: str
    run_id: str
    threshold: Decimal = Decimal("0.20")
    codes: tuple[int, ...] = (8,)

    @classmethod
    def for_month(cls, month: str, **overrides) -> "RunParams":
        """The run measuring calendar month ``YYYY-MM``, held at midnight of the next month's first day."""
        first = dt.date.fromisoformat(f"{month}-01")
        following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        last = following - dt.timedelta(days=1)
        return cls(
            start=first.isoformat(),
            end=last.isoformat(),
            run_ts=f"{following.isoformat()} 00:00:00",
            run_id=month,
            **overrides,
        )


# The November 2026 run: purchases and sales of November, headcount as of the
# run, compared with the history written before 1 December 2026.
NOVEMBER_2026 = RunParams.for_month("2026-11")

METRICS = ("headcount", "purchases", "sales")


class Tables:
    """Input tables below ``data_dir``, read once per job with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def company(self) -> DataFrame:
        return self._read("company")

    @cached_property
    def municipality(self) -> DataFrame:
        return self._read("municipality")

    @cached_property
    def federal_unit(self) -> DataFrame:
        return self._read("federal_unit")

    @cached_property
    def alert_route(self) -> DataFrame:
        return self._read("alert_route")

    @cached_property
    def registry(self) -> DataFrame:
        return self._read("registry")

    @cached_property
    def employee(self) -> DataFrame:
        return self._read("employee")

    @cached_property
    def employee_leave(self) -> DataFrame:
        return self._read("employee_leave")

    @cached_property
    def purchase(self) -> DataFrame:
        return self._read("purchase")

    @cached_property
    def sale(self) -> DataFrame:
        return self._read("sale")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self._read("snapshot")

    def values(self, metric: str, p: RunParams = NOVEMBER_2026) -> DataFrame:
        """Measured values of ``metric`` per company id for run ``p``."""
        if metric == "headcount":
            return headcount_values(self.employee, self.employee_leave, p.codes)
        if metric == "purchases":
            return monthly_values("purchases", self.purchase, p.start, p.end)
        if metric == "sales":
            return monthly_values("sales", self.sale, p.start, p.end)
        raise ValueError(f"unknown metric {metric}")

    def measure(self, metric: str, p: RunParams = NOVEMBER_2026) -> DataFrame:
        """The monitor's measure of ``metric`` for run ``p``."""
        return self.measures((metric,), p)

    def measures(self, metrics=METRICS, p: RunParams = NOVEMBER_2026) -> DataFrame:
        """Measures of several metrics: values unioned, then one join to the company master."""
        frames = [self.values(m, p) for m in metrics]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return with_company(out, self.company)


def output_dir(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """The output folder of one job run over the tables of ``data_dir``.

    Outputs (and streaming checkpoints) belong to one source, so the folder
    is keyed by the job and a digest of the input folder: running a job again
    on the same input replays it in place, on other input it starts fresh.
    """
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, job, f"source={source}", *parts)


def paths_for(spark: SparkSession, job: str, data_dir: str) -> MonitorPaths:
    """The monitor output folders of one job over ``data_dir``."""
    return MonitorPaths(output_dir(spark, job, data_dir))
