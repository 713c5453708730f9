"""Every version of each order line, as the daily files brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.operators.clean import conform_schema, dedup_keep_last, drop_zero_rows, round_measures, row_rules
from ledgerlane.schema import DATA_COLUMNS, KEY, VALUE_COLUMNS


def order_line_history(feed: DataFrame, target: DataFrame) -> DataFrame:
    """One row per version of a ``row_id``, with the time span in which it was valid.

    ``feed`` holds raw lines with their delivery position. Each file is cleaned on its
    own and overwrites the lines it names, in order of first arrival. A line gets a
    new version when one of its values changes; an identical resend adds none. Rows of
    ``target`` come first and have neither file nor start. Files without a recorded
    arrival count as the earliest. One shuffle on the key and file, one on the key.
    """
    lines = dedup_keep_last(drop_zero_rows(feed), [KEY, "file_name"], ["line_no"]).transform(row_rules).transform(round_measures)
    origin = {
        "source_file": F.col("file_name"),
        "valid_from": F.col("_arrived_at").cast("timestamp_ntz"),
        "_arrival_id": F.col("_arrival_id"),
    }
    values = F.struct(*VALUE_COLUMNS)
    sent = conform_schema(lines, origin).withColumn("_sent", F.lit(True))
    stored = target.select(*DATA_COLUMNS).withColumn("_sent", F.lit(False))
    in_order = Window.partitionBy(KEY).orderBy("_sent", "valid_from", "_arrival_id")
    states = stored.unionByName(sent, allowMissingColumns=True).withColumn("_before", F.lag(values).over(in_order))
    versions = states.where(~F.col("_before").eqNullSafe(values))
    return versions.select(
        KEY,
        F.row_number().over(in_order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "source_file",
        *VALUE_COLUMNS,
    )
