"""Web access log: popular pages per host, IP location counts, shared IPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.geo import ipv4_number
from adlogkit.functions.text import is_blank
from adlogkit.operators.relational import range_join, ranked_list, top_n_per_group, zip_by_position
from adlogkit.sources.tables import read_table


def page_and_host(access: DataFrame) -> DataFrame:
    """Add ``page`` (text after the first '//' up to any second '//') and ``host``.

    Rows whose url has no '//' are dropped.  Query strings stay in the page.
    """
    after = F.substr(F.col("url"), F.locate("//", F.col("url")) + 2)
    page = F.substring_index(after, "//", 1)
    out = access.where(F.col("url").contains("//")).withColumn("page", page)
    return out.withColumn("host", F.substring_index("page", "/", 1))


def top_pages_by_host(access: DataFrame, n: int = 3) -> DataFrame:
    hits = page_and_host(access).groupBy("host", "page").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(hits, ["host"], [F.desc("hits"), F.asc("page")], n)
    return ranked.select("host", "page", "hits", F.col("rank").cast("int"))


def top_pages_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-visited pages of each host."""
    return top_pages_by_host(read_table(spark, data_dir, "web_access", "url"))


def top_pages_list_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's three most-visited pages and hits as ordered lists."""
    top = top_pages_by_host(read_table(spark, data_dir, "web_access", "url"))
    return ranked_list(top, ["host"], "rank", ["page", "hits"]).select(
        "host", F.col("page").alias("pages"), "hits"
    )


def ip_province_counts(access: DataFrame, rules: DataFrame) -> DataFrame:
    """Hits per province, each hit counted once per matching IP range.

    Hits are first counted per distinct address, so the range join sees one
    row per address however often it repeats.
    """
    per_ip = (
        access.select(ipv4_number("ip").alias("ipnum"))
        .where(F.col("ipnum").isNotNull())
        .groupBy("ipnum")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    ranges = rules.select("start_num", "end_num", "province")
    matched = range_join(per_ip, ranges, "ipnum", "start_num", "end_num")
    return matched.groupBy("province").agg(F.sum("hits").cast("long").alias("counts"))


def ip_province_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web hits per province, by IPv4 range lookup."""
    return ip_province_counts(
        read_table(spark, data_dir, "web_access", "ip"), read_table(spark, data_dir, "ip_rules")
    )


def common_ips(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct non-blank ip texts present in both tables."""
    # Distinct first, so that a busy address is one row per task when it moves.
    left = a.select("ip").where(~is_blank("ip")).distinct()
    right = b.select("ip").where(~is_blank("ip")).distinct()
    return left.intersect(right)


def common_ips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses seen in both the web access log and the ad log."""
    return common_ips(
        read_table(spark, data_dir, "web_access", "ip"), read_table(spark, data_dir, "ad_log", "ip")
    )


def zip_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the k-th lowest range start with the k-th lowest range end, by position."""
    rules = read_table(spark, data_dir, "ip_rules", "start_ip", "start_num", "end_ip", "end_num")
    left = rules.select("start_ip", "start_num")
    right = rules.select("end_ip", "end_num", F.col("start_num").alias("_tie"))
    paired = zip_by_position(left, right, ["start_num"], ["end_num", "_tie"])
    return paired.select("k", "start_ip", "start_num", "end_ip", "end_num")


ZIP_TABLES_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY start_num) - 1 AS k, start_ip, start_num FROM ip_rules),
r AS (SELECT row_number() OVER (ORDER BY end_num, start_num) - 1 AS k, end_ip, end_num FROM ip_rules)
SELECT l.k::BIGINT AS k, start_ip, start_num, end_ip, end_num FROM l JOIN r ON l.k = r.k
"""


_PAGES_SQL = """
WITH p AS (
  SELECT split_part(substr(url, strpos(url, '//') + 2), '//', 1) AS page FROM web_access WHERE strpos(url, '//') > 0
), h AS (SELECT split_part(page, '/', 1) AS host, page, count(*)::BIGINT AS hits FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY hits DESC, page)::INT AS rank FROM h)
"""

TOP_PAGES_BY_HOST_SQL = _PAGES_SQL + "SELECT host, page, hits, rank FROM r WHERE rank <= 3"

TOP_PAGES_LIST_BY_HOST_SQL = _PAGES_SQL + """
SELECT host, list(page ORDER BY rank) AS pages, list(hits ORDER BY rank) AS hits FROM r WHERE rank <= 3 GROUP BY host
"""

IP_PROVINCE_COUNTS_SQL = """
WITH v AS (
  SELECT string_split(ip, '.') AS p FROM web_access
  WHERE regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
), n AS (
  SELECT p[1]::BIGINT * 16777216 + p[2]::BIGINT * 65536 + p[3]::BIGINT * 256 + p[4]::BIGINT AS num FROM v
  WHERE p[1]::INT <= 255 AND p[2]::INT <= 255 AND p[3]::INT <= 255 AND p[4]::INT <= 255
)
SELECT r.province, count(*)::BIGINT AS counts FROM n JOIN ip_rules r ON n.num BETWEEN r.start_num AND r.end_num
GROUP BY r.province
"""

COMMON_IPS_SQL = """
SELECT DISTINCT ip FROM web_access WHERE NOT regexp_matches(ip, '^\\s*$')
INTERSECT SELECT DISTINCT ip FROM ad_log WHERE NOT regexp_matches(ip, '^\\s*$')
"""
