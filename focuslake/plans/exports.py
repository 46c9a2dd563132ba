"""Publish the marts as CSV, along with the dashboard metrics derived from them."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators.dashboard import compute_headline_metrics
from focuslake.operators.focus import pivot_weekly_share
from focuslake.operators.relational import (
    count_rows,
    might_contain_key,
    replace_rows,
    skew_join,
    union_all,
)
from focuslake.operators.urgency import compute_lag_histogram
from focuslake.plans.parallel import persist_all, run_concurrently
from focuslake.sources.csv_files import read_csv, write_csv
from focuslake.sources.files import Location, published, publishing
from focuslake.sources.scratch import store

# Sort keys for each dashboard mart. IDs come last as tie-breakers, so the order is deterministic.
MART_SORT_KEYS = {
    "daily_focus_metrics": ("user_id", "focus_date", "quadrant"),
    "weekly_focus_share": ("user_id", "week_start", "quadrant"),
    "focus_by_quadrant": ("user_id", "sort_order"),
    "urgent_tasks": ("user_id", "created_at", "task_id"),
    "downgrade_summary": ("user_id",),
    "fct_focus_sessions": ("user_id", "started_at", "pomodoro_id"),
    "dim_tasks": ("user_id", "created_at", "task_id"),
    "data_quality_daily": ("arrived_on",),
    "data_quality_summary": (),
}
USER_MARTS = tuple(
    name for name, sort_keys in MART_SORT_KEYS.items() if "user_id" in sort_keys
)
DASHBOARD_MARTS = ("daily_focus_metrics", "focus_by_quadrant", "downgrade_summary")
_EXPORT_SORT_KEYS = MART_SORT_KEYS | {"published_users": ("user_id",)}


@dataclass(frozen=True)
class Export:
    """One export version: CSV directories, a manifest and optional dashboard JSON."""

    folder: Location

    @classmethod
    def latest(cls, spark: SparkSession, output: str) -> "Export":
        return cls(published(spark, output, "marts"))

    def manifest(self) -> dict:
        return json.loads((self.folder / "manifest.json").read_text())

    def read(self, name: str, as_text: bool = False) -> DataFrame:
        """Read a mart with the manifest's schema, or with all columns as strings if ``as_text``."""
        metadata = self.manifest()["exports"].get(name)
        folder = self.folder / name
        if metadata is None or not folder.exists():
            raise FileNotFoundError(
                f"{self.folder} lacks {name}; export the marts again"
            )
        columns = metadata["columns"].items()
        schema = ", ".join(
            f"{column} {'string' if as_text else dtype}" for column, dtype in columns
        )
        df = read_csv(folder.spark, folder.path, schema)
        return df.fillna("") if as_text else df

    def describe(self) -> DataFrame:
        """Read back every mart and return its header, row count and empty cell count."""

        def profile_mart(name: str) -> DataFrame:
            df = self.read(name, as_text=True)
            empty_count_sql = " + ".join(f"int({column} = '')" for column in df.columns)
            return df.select(
                F.lit(name).alias("mart"),
                F.lit(",".join(df.columns)).alias("header"),
                F.count("*").alias("row_count"),
                F.expr(f"coalesce(sum({empty_count_sql}), 0) as empty_cells"),
            )

        return union_all(map(profile_mart, self.manifest()["exports"]))

    def users(self) -> DataFrame:
        """Return each exported user and the last arrival date their metrics cover."""
        if "published_users" in self.manifest()["exports"]:
            return self.read("published_users")
        last_day = self.read("data_quality_daily").agg(F.max("arrived_on")).scalar()
        return self.read("downgrade_summary").select(
            "user_id", last_day.alias("data_through")
        )

    def dashboard(self) -> DataFrame:
        """Read the stored headline metrics for each user."""
        return self.folder.spark.read.json(
            f"{self.folder}/dashboard", self._numbers().schema
        )

    def write_dashboard(self) -> None:
        """Write the headline metrics and the data for each chart whose mart was exported."""
        exported = self.manifest()["exports"]
        datasets = {"dashboard": self._numbers()}
        if "weekly_focus_share" in exported:
            datasets["charts/weekly_shares"] = pivot_weekly_share(
                self.read("weekly_focus_share")
            )
        if "urgent_tasks" in exported:
            datasets["charts/downgrade_lags"] = compute_lag_histogram(
                self.read("urgent_tasks")
            )
        writes = (
            partial(df.write.json, f"{self.folder}/{name}", ignoreNullFields=False)
            for name, df in datasets.items()
        )
        run_concurrently(self.folder.spark, *writes)

    def _numbers(self) -> DataFrame:
        return compute_headline_metrics(*map(self.read, DASHBOARD_MARTS))


def export_marts(
    tables: Mapping[str, DataFrame],
    output: str,
    source: str,
    names: Sequence[str] = tuple(MART_SORT_KEYS),
    with_dashboard: bool = True,
) -> Export:
    """Publish stored marts, their manifest and the dashboard as one version of ``output/marts``."""
    marts = {name: tables[name] for name in names}
    spark = marts[names[0]].sparkSession
    with publishing(spark, output, "marts") as folder:
        writes = (
            partial(write_csv, marts[n], f"{folder}/{n}", _EXPORT_SORT_KEYS[n])
            for n in names
        )
        row_counts, *_ = run_concurrently(spark, partial(count_rows, marts), *writes)
        manifest = {
            "exported_at": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "source": source,
            "exports": {
                name: {"row_count": row_counts[name], "columns": dict(df.dtypes)}
                for name, df in marts.items()
            },
        }
        (folder / "manifest.json").create_text(json.dumps(manifest, indent=2))
        if with_dashboard:
            Export(folder).write_dashboard()
    return Export(folder)


def export_users(
    tables: Mapping[str, DataFrame],
    users: DataFrame,
    data_through: date | None,
    output: str,
    source: str,
) -> Export:
    """Republish the given users, retaining all other users' rows from the previous version.

    The ``published_users`` export records the last arrival date each user's metrics cover. Rows
    that won't be published are filtered out at scan time, before any shuffle.
    """
    spark = users.sparkSession
    refresh_filter = might_contain_key(users)
    refreshed = {
        name: skew_join(
            tables[name].filter(refresh_filter), users, ["user_id"], "left_semi"
        )
        for name in USER_MARTS
    }
    refreshed["published_users"] = users.withColumn(
        "data_through", F.lit(data_through).cast("date")
    )
    try:
        previous = Export.latest(spark, output)
    except FileNotFoundError:
        retained = {}
    else:
        retain_filter = might_contain_key(
            previous.users().select("user_id").join(users, "user_id", "left_anti")
        )
        retained = {
            name: previous.read(name).filter(retain_filter) for name in USER_MARTS
        }
        retained["published_users"] = previous.users()

    def merge_with_retained(name: str) -> DataFrame:
        return (
            replace_rows(retained[name], users, refreshed[name])
            if retained
            else refreshed[name]
        )

    builders = {name: partial(merge_with_retained, name) for name in refreshed}
    marts = persist_all(spark, lambda _, df: store(df), builders)
    return export_marts(marts, output, source, names=list(marts))
