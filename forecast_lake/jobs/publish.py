"""Publish the store as gzipped SQLite archives, for consumers that read that format."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.times import is_valid_day
from forecast_lake.scratch import materialize
from forecast_lake.session import register_module_by_value, task_count
from forecast_lake.sources import folders
from forecast_lake.sources.archive_file import pack_archive
from forecast_lake.sources.editions import next_edition
from forecast_lake.sources.files import open_folder, write_file
from forecast_lake.sources.store import DATES, ORPHAN_FACTS, POINTS, TEMPERATURE, Store

register_module_by_value(__name__)

log = logging.getLogger(__name__)

FACTS_PER_ARCHIVE = 500_000


def publish_archives(
    store: Store, folder: str, facts_per_archive: int = FACTS_PER_ARCHIVE
) -> DataFrame:
    """Write the store to a new edition of ``folder`` as ``{yyyy-MM}/part-N.db.gz`` files.

    Each month is hash-partitioned by point into archives of roughly ``facts_per_archive`` facts.
    An archive contains only the dates and points its facts reference. Facts without a valid date
    or a point go to the edition's ``quarantine`` table. Returns each archive's ``file_path``,
    ``fact_count``, ``database_bytes`` and ``packed_bytes``.
    """
    spark, day = store.spark, F.col("valid_date")
    month = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2))
    # Valid dates and months have bounded cardinality, so they are safe to broadcast.
    dates = F.broadcast(
        store.read(DATES).filter(is_valid_day(day)).withColumn("month", month)
    )
    facts = materialize(
        store.read(TEMPERATURE)
        .join(dates, "date_id", "left")
        .join(store.read(POINTS), "point_id", "left")
    )
    reason = F.when(day.isNull(), "no_real_day").when(F.isnull("lon"), "no_point")
    rejected_facts = facts.filter(reason.isNotNull()).select(
        *TEMPERATURE.columns, reason.alias("reason")
    )
    orphan_facts = store.read(ORPHAN_FACTS).select(
        *TEMPERATURE.columns,
        F.when(F.col("missing_date"), "no_real_day").otherwise("no_point"),
    )
    valid_facts = facts.filter(reason.isNull())
    part_counts = materialize(
        valid_facts.groupBy("month").agg(
            F.ceil(F.count("*") / facts_per_archive).alias("parts")
        )
    )
    part_index = F.pmod(F.xxhash64("point_id"), F.col("parts"))
    facts_with_path = valid_facts.join(F.broadcast(part_counts), "month").withColumn(
        "file_path", F.format_string("%s/part-%05d.db.gz", "month", part_index)
    )
    num_partitions = max(
        task_count(spark), part_counts.agg(F.sum("parts")).first()[0] or 0
    )

    with next_edition(spark, folder) as edition_path:
        uri = folders.to_uri(spark, edition_path)

        def write_archive(table: pa.Table) -> pa.Table:
            path = table["file_path"][0].as_py()
            compressed, database_bytes = pack_archive(table)
            write_file(open_folder(uri), path, compressed)
            sizes = {"database_bytes": database_bytes, "packed_bytes": len(compressed)}
            return pa.Table.from_pylist(
                [{"file_path": path, "fact_count": table.num_rows, **sizes}]
            )

        rejected_facts.union(orphan_facts).write.parquet(f"{edition_path}/quarantine")
        report = materialize(
            facts_with_path.drop("month", "parts")
            .repartition(num_partitions, "file_path")
            .groupBy("file_path")
            .applyInArrow(
                write_archive,
                "file_path string, fact_count bigint, database_bytes bigint, packed_bytes bigint",
            )
        )
    log.info("published %s", edition_path)
    return report
