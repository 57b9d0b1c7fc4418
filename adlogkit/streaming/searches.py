"""Hot searches over a stream of search records.

Records arrive from a message topic: Kafka when servers are configured, or a
folder of stored topic files with the same columns (topic, partition, offset,
arrival time, value).  A record's value is tab-separated: time
(yyyyMMddHHmmss, UTC), user id, query word, result rank, click order, url.

Counts are kept in Spark's state store, checkpointed under the session's
checkpoint dir, so a restarted job resumes where it stopped without counting
a record twice.  Records are never discarded for lateness: a late record
counts toward its own day, as a day's total is meant to be complete.

Every ``write_`` function works off what has arrived and stops, or, with
``every``, keeps running: it returns the running query and starts a batch
each time that interval has passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adlogkit.functions.text import is_blank
from adlogkit.functions.timefmt import day_key, parse_compact
from adlogkit.session import scratch_path, use_utc
from adlogkit.sources.versions import VersionedTable

TOPIC_SCHEMA = "topic string, kpartition int, offset bigint, kafka_ts timestamp, value string"
PARSED_COLUMNS = ["topic", "kpartition", "offset", "ts", "user_id", "word", "day"]
# Topic that cleaned records are published to.
CLEAN_TOPIC = "searches_clean"


# Session settings of the jobs' topics; without servers they use stored topic files.
SERVERS_SETTING = "adlogkit.kafka.servers"
TOPICS_SETTING = "adlogkit.kafka.topics"
STARTING_SETTING = "adlogkit.kafka.starting"
RECORDS_SETTING = "adlogkit.kafka.records_per_batch"
COUNTS_SCHEMA = "day string, word string, n long"
TOP_SCHEMA = "rank int, day string, word string, n long"


def kafka_options(
    servers: str, topics: str, starting: str = "earliest", records_per_batch: int | None = None
) -> dict[str, str]:
    """Where a Kafka stream reads and how much at a time.

    ``topics`` are separated by commas.  ``starting`` is where a stream without a
    checkpoint begins: "earliest", "latest", or offsets per topic and partition
    as JSON.  ``records_per_batch`` spreads a long backlog over several batches.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting}
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return options


def kafka_stream(
    spark: SparkSession, servers: str, topics: str, starting: str = "earliest", records_per_batch: int | None = None
) -> DataFrame:
    """Subscribe to Kafka topics, as the topic columns used here."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting, records_per_batch)).load()
    return raw.select(
        "topic",
        F.col("partition").alias("kpartition"),
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def stored_topic_stream(
    spark: SparkSession, folder: str, file_glob: str | None = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Stream stored topic files of a folder (each file read once, in arrival order)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def text_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """[value]: a stream of text lines from files arriving in a folder."""
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def parse_fields(fields: Column) -> list[Column]:
    return [
        parse_compact(F.try_element_at(fields, F.lit(1))).alias("ts"),
        F.try_element_at(fields, F.lit(2)).alias("user_id"),
        F.try_element_at(fields, F.lit(3)).alias("word"),
    ]


def parse_searches(records: DataFrame, separator: str = "\t", fields: int = -1) -> DataFrame:
    """[topic, kpartition, offset, ts, user_id, word, day] of well-formed records.

    Values split on each separator keeping empty fields; records with fewer
    than three fields, a time that does not parse or a blank word are dropped.
    With a number of ``fields``, the last one is the rest of the value.
    """
    parts = F.split(F.col("value"), separator, fields)
    parsed = records.select("topic", "kpartition", "offset", F.size(parts).alias("_n"), *parse_fields(parts))
    good = parsed.where((F.col("_n") >= 3) & F.col("ts").isNotNull() & ~is_blank("word"))
    return good.select(*PARSED_COLUMNS[:-1], day_key("ts").alias("day"))


def _run(writer: DataStreamWriter, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _search_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics that the session's settings name, else the stored topic of the data folder."""
    use_utc(spark)
    servers = spark.conf.get(SERVERS_SETTING, None)
    if servers:
        records = spark.conf.get(RECORDS_SETTING, None)
        return kafka_stream(
            spark, servers, spark.conf.get(TOPICS_SETTING), spark.conf.get(STARTING_SETTING, "earliest"), int(records) if records else None
        )
    # A pattern lets the stream start from a single file as well as from a folder of part files.
    return stored_topic_stream(spark, f"{data_dir.rstrip('/')}/[s]earch_log.parquet", None)


def write_parsed(records: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Parse a record stream into a Parquet sink; the sink's log makes it exactly once."""
    return _run(parse_searches(records).writeStream.format("parquet").option("path", sink), checkpoint, every)


def search_log_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search records streamed from the stored topic, parsed into a Parquet sink."""
    base = scratch_path(spark, "search-parse")
    write_parsed(_search_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*PARSED_COLUMNS)


def running_counts(searches: DataFrame) -> DataFrame:
    return searches.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def windowed_running_counts(searches: DataFrame, lateness: str) -> DataFrame:
    """Counts per UTC day and word whose state is dropped once a day is closed.

    A day closes when the event-time watermark (latest time seen minus
    ``lateness``) passes its end; records arriving later for a closed day are
    not counted.  This bounds the state of a job that runs for months.
    """
    day_window = F.window("ts", "1 day")
    counts = (
        searches.withWatermark("ts", lateness)
        .groupBy(day_window.alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select(F.date_format("w.start", "yyyyMMdd").alias("day"), "word", "n")


#: Batches whose updates are kept apart before they are merged into one table.
MERGE_AFTER = 20


def write_running_counts(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str | None = None,
    every: str | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """Keep counts per (day, word) in state; after each batch publish the changed ones.

    The sink is a versioned table: a batch appears in it whole or not at all.
    Counts only grow, so the current count of a key is its largest update, and a
    replayed batch changes nothing.  Once more than ``merge_after`` folders
    have gathered, they are merged into one with a row per key, so that the sink
    grows with the keys and not with the batches.  Without ``lateness`` no record
    is ever dropped and state keeps every day; with it, days older than the
    watermark are closed (see ``windowed_running_counts``).
    """
    searches = parse_searches(records)
    counts = running_counts(searches) if lateness is None else windowed_running_counts(searches, lateness)
    table = VersionedTable(records.sparkSession, sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        folders, added = table.folders(), table.new_folder()
        batch.write.parquet(f"{sink}/{added}")
        folders.append(added)
        if len(folders) > merge_after:
            merged = table.new_folder()
            _largest(table.read(COUNTS_SCHEMA, folders)).write.parquet(f"{sink}/{merged}")
            folders = [merged]
        table.switch(folders)

    return _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, every)


def _largest(updates: DataFrame) -> DataFrame:
    return updates.groupBy("day", "word").agg(F.max("n").alias("n"))


def read_running_counts(spark: SparkSession, sink: str) -> DataFrame:
    """[day, word, n]: the counts after the latest batch."""
    return _largest(VersionedTable(spark, sink).read(COUNTS_SCHEMA))


def stream_running_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running searches per day and word, kept in streaming state."""
    base = scratch_path(spark, "search-counts")
    write_running_counts(_search_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return read_running_counts(spark, f"{base}/out")


#: How long after its end a day still takes searches in the bounded running counts.
DAY_LATENESS = "2 days"


def stream_running_counts_watermarked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running searches per day and word whose state forgets a day once it is closed."""
    base = scratch_path(spark, "search-counts-closing")
    write_running_counts(_search_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint", DAY_LATENESS)
    return read_running_counts(spark, f"{base}/out")


def _ranked(batch: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    # The input holds at most k rows more than the batch's updated keys.
    return batch.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def _publish_top_k(
    counts: DataFrame,
    order: list[Column],
    k: int,
    sink: str,
    checkpoint: str,
    current: Column | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Keep counts in state (update mode) and publish the top k after each batch.

    Counts only grow, so a key can enter the top k only in a batch that
    updates it: the new top k is the top k of the previous one together with
    the batch's updated keys.  Each batch therefore touches its own updates
    and k published rows, never the whole state, and a replayed batch gives
    the same table.  Of the previous table only rows that meet ``current``
    stay, so that a report on today starts anew at midnight.
    """
    cols = ["day", "word", "n"]
    table = VersionedTable(counts.sparkSession, sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(TOP_SCHEMA).select(*cols)
        if current is not None:
            previous = previous.where(current)
        top = _largest(batch.select(*cols).unionByName(previous)).orderBy(*order).limit(k)
        folder = table.new_folder()
        _ranked(top, order, cols).write.parquet(f"{sink}/{folder}")
        table.switch([folder])

    return _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, every)


def write_top_searches(
    records: DataFrame, sink: str, checkpoint: str, k: int = 10, day: str | None = None, every: str | None = None
) -> StreamingQuery:
    """After each batch, publish the k largest (day, word) totals, or one day's words.

    ``day`` is an 8-digit day, or "today" for the current UTC date, read
    again in every batch.
    """
    searches = parse_searches(records)
    current = None
    if day is not None:
        current = F.col("day") == (F.date_format(F.current_date(), "yyyyMMdd") if day == "today" else F.lit(day))
        searches = searches.where(current)
    order = [F.desc("n"), F.asc("day"), F.asc("word")]
    return _publish_top_k(running_counts(searches), order, k, sink, checkpoint, current, every)


def read_latest_top(spark: SparkSession, sink: str) -> DataFrame:
    """[rank, day, word, n]: the table published by the latest batch."""
    return VersionedTable(spark, sink).read(TOP_SCHEMA)


def stream_top_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest (day, word) search totals, kept over the stream."""
    base = scratch_path(spark, "search-top")
    write_top_searches(_search_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return read_latest_top(spark, f"{base}/out").select("rank", "day", "word", "n")


# The day reported by the per-day top searches.
REPORT_DAY = "20260303"


def stream_top_searches_for_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched words of the report day, kept over the stream."""
    base = scratch_path(spark, "search-top-day")
    write_top_searches(
        _search_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint", day=REPORT_DAY
    )
    return read_latest_top(spark, f"{base}/out").select("rank", "word", "n")


def clean_messages(records: DataFrame, topic: str = CLEAN_TOPIC) -> DataFrame:
    """[topic, key, value]: one message per valid record, keyed by user id."""
    searches = parse_searches(records)
    value = F.concat(F.date_format("ts", "yyyyMMddHHmmss"), F.lit("\t"), F.col("word"))
    return searches.select(F.lit(topic).alias("topic"), F.col("user_id").alias("key"), value.alias("value"))


def publish_stream(
    messages: DataFrame, checkpoint: str, path: str | None = None, servers: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Write keyed text messages to Kafka, or to a folder of topic files."""
    if servers:
        writer = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    else:
        writer = messages.writeStream.format("json").option("path", path)
    return _run(writer, checkpoint, every)


def clean_search_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid search records published as keyed messages; the topic read back."""
    base, servers = scratch_path(spark, "search-publish"), spark.conf.get(SERVERS_SETTING, None)
    publish_stream(clean_messages(_search_source(spark, data_dir)), f"{base}/checkpoint", f"{base}/topic", servers)
    if servers:
        topic = spark.read.format("kafka").options(**kafka_options(servers, CLEAN_TOPIC)).load()
        back = topic.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
    else:
        back = spark.read.schema("topic string, key string, value string").json(f"{base}/topic")
    return back.distinct()


def line_records(lines: DataFrame) -> DataFrame:
    """Text lines as topic records without a topic position."""
    return lines.select(
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("kpartition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("value"),
    )


def line_stream_top_words(
    lines: DataFrame, day: str, sink: str, checkpoint: str, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Top k words of one day over a stream of text lines: time, user and query, a space apart.

    The query is the rest of its line, so it may hold spaces itself.
    """
    searches = parse_searches(line_records(lines), separator=" ", fields=3).where(F.col("day") == F.lit(day))
    order = [F.desc("n"), F.asc("word")]
    return _publish_top_k(running_counts(searches), order, k, sink, checkpoint, every=every)

_PARSED_SQL = """
WITH p AS (SELECT topic, kpartition, "offset", string_split(value, chr(9)) AS f FROM search_log),
t AS (SELECT topic, kpartition, "offset", CASE WHEN regexp_full_match(f[1], '[0-9]{14}')
        THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS ts, f[2] AS user_id, f[3] AS word
      FROM p WHERE len(f) >= 3),
s AS (SELECT topic, kpartition, "offset", ts, user_id, word, strftime(ts, '%Y%m%d') AS day FROM t
      WHERE ts IS NOT NULL AND word IS NOT NULL AND NOT regexp_matches(word, '^\\s*$'))
"""

SEARCH_LOG_PARSE_SQL = _PARSED_SQL + "SELECT * FROM s"

STREAM_RUNNING_COUNTS_SQL = _PARSED_SQL + "SELECT day, word, count(*)::BIGINT AS n FROM s GROUP BY 1, 2"

STREAM_TOP_SEARCHES_SQL = _PARSED_SQL + """
, c AS (SELECT day, word, count(*)::BIGINT AS n FROM s GROUP BY 1, 2)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, day, word)::INT AS rank, day, word, n FROM c) WHERE rank <= 10
"""

STREAM_TOP_SEARCHES_FOR_DAY_SQL = _PARSED_SQL + f"""
, c AS (SELECT word, count(*)::BIGINT AS n FROM s WHERE day = '{REPORT_DAY}' GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM c) WHERE rank <= 10
"""

CLEAN_SEARCH_PUBLISH_SQL = _PARSED_SQL + f"""
SELECT DISTINCT '{CLEAN_TOPIC}' AS topic, user_id AS key, strftime(ts, '%Y%m%d%H%M%S') || chr(9) || word AS value FROM s
"""
