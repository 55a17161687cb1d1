"""Compare the ranking reports of two runs, using only their exported files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, size, when

from tillbook.operators.frames import union_all
from tillbook.plans.reports import REPORTS
from tillbook.sources.exports import OutputFolder, read_fields
from tillbook.sources.scratch import stage


def compare_runs(
    spark: SparkSession, root: str, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return one row per record in either run's reports, with its position and value in each.

    Records are keyed by ``item`` (the first column) and ``detail`` (the second, unless that is
    the value column). Position and value are null for a run that does not contain the record.
    """
    run_times = {"old": old_time, "new": new_time}
    fields = col("fields")
    records_df = stage(
        union_all(
            read_fields(
                spark, OutputFolder(root, run_time).csv_path(report)
            ).withColumns({"run": lit(run), "report": lit(report)})
            for run, run_time in run_times.items()
            for report in REPORTS
        )
    )
    part_keys = ["run", "report", "part"]
    running_count = F.sum("count").over(
        Window.partitionBy("run", "report").orderBy("part")
    )
    offsets_df = (
        records_df.groupBy(*part_keys)
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    detail = when(size(fields) > 2, fields[1]).alias("detail")
    metrics = {
        "position": col("earlier") + col("place"),
        "value": element_at(fields, -1).cast("double"),
    }
    return (
        records_df.join(offsets_df, part_keys)
        .groupBy("report", fields[0].alias("item"), detail)
        .agg(
            *(
                F.min(when(col("run") == run, metric)).alias(f"{run}_{name}")
                for name, metric in metrics.items()
                for run in run_times
            )
        )
    )
