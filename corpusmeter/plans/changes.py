"""What changed inside files from one download to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.operators.ranking import with_previous
from corpusmeter.operators.skew import cut
from corpusmeter.operators.versions import RECENCY, successful, with_body_measures
from corpusmeter.plans.common import SUCCESSFUL_SQL, table
from corpusmeter.plans.profile import BROADCAST_IDS


def file_line_changes(downloads: DataFrame) -> DataFrame:
    """The lines that a file's next successful download has more or less often than the one before.

    Downloads are paired by their digests alone; only bodies that differ are
    then split into lines, and only the counts of their lines are shuffled.
    With very many changed files (over ``BROADCAST_IDS``) their bodies are, too."""
    good = successful(downloads)
    attempts = with_body_measures(good.select("download_id", "url", "requested_at", "content"), ["sha256_hexdigest"])
    attempts = attempts.groupBy(*RECENCY, "url", "sha256_hexdigest").agg(F.count(F.lit(1)).alias("copies"))
    pairs = with_previous(attempts, ["url"], list(RECENCY), ["download_id", "sha256_hexdigest", "copies"]).where("sha256_hexdigest != previous.sha256_hexdigest")
    ids = [F.col("previous.download_id").alias("from_download_id"), F.col("download_id").alias("to_download_id")]
    sides = F.array(
        F.struct(F.col("previous.download_id").alias("download_id"), F.col("previous.copies").alias("copies"), F.lit(False).alias("later")),
        F.struct("download_id", "copies", F.lit(True).alias("later")),
    )
    sides = cut(pairs.select("url", *ids, F.inline(sides)))
    bodies = good.select("download_id", "content").join(F.broadcast(sides) if sides.count() <= BROADCAST_IDS else sides, "download_id")
    keys = ["url", "from_download_id", "to_download_id"]
    lines = bodies.select(*keys, "copies", "later", F.explode_outer(T.split_lines(T.decode_utf8("content"))).alias("line"))
    # A download that the log holds several times counts once.
    counts = lines.groupBy(*keys, "line").agg(*[
        F.expr(f"count_if({side}) div coalesce(max(CASE WHEN {side} THEN copies END), 1)").alias(name)
        for side, name in (("NOT later", "n_before"), ("later", "n_after"))])
    return counts.where("n_before != n_after")


def run_file_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_line_changes(table(spark, tables_dir, "downloads"))


FILE_LINE_CHANGES_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
p AS (SELECT url, lag(download_id) OVER w AS f, download_id AS t FROM s WINDOW w AS (PARTITION BY url ORDER BY requested_at, download_id)),
l AS (SELECT download_id, unnest(string_split(decode(content), chr(10))) AS line FROM s),
n AS (SELECT download_id, line, count(*) AS n FROM l GROUP BY ALL),
b AS (SELECT url, f, t, line, n AS before, 0 AS after FROM p JOIN n ON n.download_id = f
      UNION ALL SELECT url, f, t, line, 0, n FROM p JOIN n ON n.download_id = t WHERE f IS NOT NULL)
SELECT url, f AS from_download_id, t AS to_download_id, line, sum(before)::BIGINT AS n_before, sum(after)::BIGINT AS n_after
FROM b GROUP BY url, f, t, line HAVING sum(before) <> sum(after)
"""
