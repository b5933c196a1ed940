"""Daily digest of the latest alert log. The digest is written to a file; nothing is sent."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gondola.alerts.log import TIMESTAMP_FORMAT, AlertLog, get_top_critical_alerts
from gondola.alerts.rules import SEVERITIES
from gondola.session import small_frame
from gondola.sources.files import HadoopFileSystem

MAX_CRITICAL_IN_DIGEST = 10


@dataclass(frozen=True)
class Digest:
    subject: str
    lines: tuple[str, ...]

    def text(self) -> str:
        return "\n".join([f"Subject: {self.subject}", "", *self.lines, ""])

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per line, with the subject as line 0."""
        numbered_lines = enumerate([self.subject, *self.lines])
        return small_frame(spark, numbered_lines, "line_no int, line string")


def build_digest(alert_log: AlertLog, run_ts: datetime) -> Digest:
    """Summarise one run, collecting only severity counts and up to ten alerts to the driver."""
    alerts = alert_log.read(run_ts)
    counts = dict(alerts.groupBy("severity").count().collect())
    critical_messages = [
        alert.message
        for alert in get_top_critical_alerts(alerts, MAX_CRITICAL_IN_DIGEST).collect()
    ]
    severities_by_count = sorted(
        counts, key=lambda name: (-counts[name], SEVERITIES.index(name))
    )
    total = sum(counts.values())
    log_name = "/".join(alert_log.path(run_ts).split("/")[-2:])
    return Digest(
        subject=f"Alerts — {counts.get('critical', 0)} critical, {total} total",
        lines=(
            "Daily Alert Digest",
            f"Run: {run_ts.strftime(TIMESTAMP_FORMAT)}",
            "",
            "Summary:",
            *(f"  {name.upper()}: {counts[name]:,}" for name in severities_by_count),
            "",
            f"Top {len(critical_messages)} critical alerts:",
            *(f"  - {message}" for message in critical_messages),
            "",
            f"Full detail: {total:,} total alerts in {log_name}",
        ),
    )


def write_digest(
    spark: SparkSession, log_dir: str, digest_dir: str, run_ts: datetime | None = None
) -> Digest:
    """Write a run's `digest_<run_ts>.txt` unless it exists. Defaults to the latest complete run."""
    alert_log = AlertLog(spark, log_dir)
    run_ts = run_ts or alert_log.newest_run()
    digest = build_digest(alert_log, run_ts)
    path = f"{digest_dir}/digest_{run_ts:%Y%m%d_%H%M%S}.txt"
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        fs.create_text(path, digest.text())
    return digest
