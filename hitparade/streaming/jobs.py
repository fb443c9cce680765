"""Streaming jobs over chart lines and entries.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, starts a Structured Streaming query and returns it. Progress (which
files were read) and any running state live in the checkpoint folder, so a
stopped job restarted with the same folders continues where it stopped:
no input is lost or counted twice.

Outputs are written so that replaying a micro-batch after a failure cannot
duplicate rows: ingestion uses Spark's file sink, whose commit log hides
files of unfinished batches, and jobs that write from ``foreachBatch`` write
each batch into its own ``batch_id=<n>`` folder, which a replay of that batch
replaces.

Readers (:func:`ingested`, :func:`current_counts`, :func:`latest_snapshot`,
:func:`report_snapshot`) turn those folders back into the tables the jobs
maintain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitparade.functions.grammar import OK
from hitparade.functions.text import STOP_WORDS, clean, is_hit, is_stop_word, member_title, words
from hitparade.operators import counts as C
from hitparade.operators import stats as S
from hitparade.operators.lines import line_status_summary, parse_lines, tag_lines
from hitparade.operators.ranking import top_k
from hitparade.operators.slots import is_late

BATCH = "batch_id"
#: Every so many batches a counting job writes all its counts instead of the changed ones, so
#: that readers never need more batches than that. Part of the format of its output.
ALL_COUNTS_EVERY = 50


def _start(writer, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def _last_batch(written: DataFrame) -> int:
    """The latest batch in a table of batch folders, told from its files' names."""
    return max(int(re.search(rf"{BATCH}=(\d+)", name)[1]) for name in written.inputFiles())


# ---------------------------------------------------------------- ingestion


def ingest_lines(lines: DataFrame, out: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Parse arriving lines once into two tables under ``out``.

    ``entries`` holds line_id, source_file, artist, title and flag of the ok
    lines, ``quarantine`` the line_id, value and status of the others. Each
    batch has its own folder in both, which a repeated batch replaces, so a
    stop between the two writes neither loses nor repeats a line.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = F.col("status") == OK
        try:
            _write_batch(batch.where(ok).select("line_id", "source_file", "artist", "title", "flag"),
                         f"{out}/entries", batch_id)
            _write_batch(batch.where(~ok).select("line_id", F.col("raw").alias("value"), "status"),
                         f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    tagged = tag_lines(lines.select("line_id", "source_file", "value"))
    return _start(tagged.writeStream.foreachBatch(write), checkpoint, available_now, None)


def ingested_entries(spark: SparkSession, out: str) -> DataFrame:
    """line_id, source_file, artist, title, flag of the ok lines ingested so far."""
    return spark.read.parquet(f"{out}/entries").drop(BATCH)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """line_id, value and status of the bad lines ingested so far."""
    return spark.read.parquet(f"{out}/quarantine").drop(BATCH)


# ---------------------------------------------------------------- running counts


def _changelog(counts: DataFrame, keys: list[str], out: str, checkpoint: str,
               available_now: bool) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each batch's changed
    rows to ``out/batch_id=<n>``, and now and then all rows."""
    spark, values = counts.sparkSession, [c for c in counts.columns if c not in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % ALL_COUNTS_EVERY == 0:
            changes = batch.withColumn(BATCH, F.lit(batch_id))
            batch = _latest(_log_since_all(spark, out, batch_id - 1).unionByName(changes), keys, values)
        _write_batch(batch, out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, None)


def _log_since_all(spark: SparkSession, out: str, last: int) -> DataFrame:
    """What was written up to batch ``last`` from the latest batch with all counts on."""
    first = last // ALL_COUNTS_EVERY * ALL_COUNTS_EVERY
    folders = [f"{out}/{BATCH}={n}" for n in range(first, last + 1)]
    return spark.read.option("basePath", out).parquet(*folders)


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return log.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col("v." + c).alias(c) for c in values])


def current_counts(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key in a changelog written by a counting job."""
    return _latest(_log_since_all(spark, out, _last_batch(spark.read.parquet(out))), keys, values)


def word_counts(lines: DataFrame, out: str, checkpoint: str, stop_words=STOP_WORDS,
                available_now: bool = False) -> StreamingQuery:
    """Running occurrences of every non-stop title word over the ok lines."""
    counts = C.word_counts(parse_lines(lines.select("value")), stop_words)
    return _changelog(counts, ["word"], out, checkpoint, available_now)


def artist_hit_counts(lines: DataFrame, out: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Running hits per artist over the ok lines."""
    counts = C.artist_hit_counts(parse_lines(lines.select("value")))
    return _changelog(counts, ["artist"], out, checkpoint, available_now)


def line_status_counts(lines: DataFrame, out: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Running lines per delivered file and status ('ok', 'malformed', 'bad_flag').

    Needs only ``source_file`` and ``value``, so it runs on raw text files too.
    """
    counts = line_status_summary(lines.select("source_file", "value"))
    return _changelog(counts, ["source_file", "status"], out, checkpoint, available_now)


def weekly_hits(entries: DataFrame, out: str, late_out: str, checkpoint: str,
                available_now: bool = False) -> list[StreamingQuery]:
    """Entries and hits per (chart_code, chart_week) from on-time rows.

    A row is late when it loaded more than 56 days after its chart week
    began; late rows are not counted but appended to ``late_out`` (entry_id,
    chart_code, chart_week, loaded_at) by a second query with its own
    checkpoint. The running state holds one row per chart week, which the
    calendar bounds, so it needs no eviction.
    """
    late = F.coalesce(is_late(), F.lit(False))
    on_time = (
        entries.where(~late)
        .groupBy("chart_code", "chart_week")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.count_if(is_hit("flag")).alias("n_hits"))
    )
    counting = _changelog(on_time, ["chart_code", "chart_week"], out, f"{checkpoint}/counts", available_now)
    late_rows = entries.where(late).select("entry_id", "chart_code", "chart_week", "loaded_at")
    writer = late_rows.writeStream.format("parquet").option("path", late_out).outputMode("append")
    side = _start(writer, f"{checkpoint}/late", available_now, None)
    return [counting, side]


# ---------------------------------------------------------------- reports


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot written by the latest batch of a report job."""
    return spark.read.parquet(f"{out}/{BATCH}={_last_batch(spark.read.parquet(out))}")


def top_words(lines: DataFrame, out: str, checkpoint: str, k: int = 15, stop_words=STOP_WORDS,
              available_now: bool = False) -> StreamingQuery:
    """After every batch, the k most frequent non-stop words so far (rank, word, n).

    Counts only grow, so a word outside the previous top k can enter it only
    by changing in the current batch. Each batch therefore ranks just the
    previous top k together with the words whose counts changed (update mode),
    never the whole vocabulary. The previous top k is read from the snapshot of
    the latest earlier batch, so replaying a batch gives the same snapshot.
    """
    counts = C.word_counts(parse_lines(lines.select("value")), stop_words)
    spark = lines.sparkSession

    def write(changed: DataFrame, batch_id: int) -> None:
        candidates = changed.select("word", "n")
        previous = _previous_snapshot(spark, out, batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous.select("word", "n"))
        best = candidates.groupBy("word").agg(F.max("n").alias("n"))
        _write_batch(top_k(best, "word", k).coalesce(1), out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, None)


def _previous_snapshot(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The snapshot of the batch before ``batch_id``; the first batch has none.

    Batches are numbered without gaps, so only that one folder is read, and a
    folder that can't be read stops the job instead of restarting its totals.
    """
    return spark.read.parquet(f"{out}/{BATCH}={batch_id - 1}") if batch_id else None


def _report_items(entries: DataFrame) -> DataFrame:
    """Per entry, the keys the running report counts: its artist and title
    (``n`` 1, ``hits`` 1 for a hit), each title token (``n`` 1) and each
    distinct member word (``held`` 1, ``held_hits`` 1 for a hit). Tokens and
    member words share the kind ``word``, so a word's occurrences and its
    membership counts live in one state row and change together."""
    hit = is_hit("flag").cast("long")
    item = "struct<kind:string,key:string,n:bigint,hits:bigint,held:bigint,held_hits:bigint>"

    def make(kind, key, n, hits, held, held_hits):
        return F.struct(
            F.lit(kind).alias("kind"), key.alias("key"), F.lit(n).cast("bigint").alias("n"),
            hits.cast("bigint").alias("hits"), F.lit(held).cast("bigint").alias("held"),
            held_hits.cast("bigint").alias("held_hits"),
        )

    zero = F.lit(0)
    none = F.array().cast(f"array<{item}>")
    items = F.concat(
        F.array(make(S.ARTIST, F.col("artist"), 1, F.col("_hit"), 0, zero),
                make(S.TITLE, F.col("title"), 1, F.col("_hit"), 0, zero)),
        F.coalesce(F.transform(words("_clean"), lambda w: make("word", w, 1, zero, 0, zero)), none),
        F.coalesce(F.transform(F.array_distinct(words("_member")),
                               lambda w: make("word", w, 0, zero, 1, F.col("_hit"))), none),
    )
    titled = entries.select(
        "artist", "title", hit.alias("_hit"),
        clean("title").alias("_clean"), member_title("title").alias("_member"),
    )
    return titled.select(F.explode(items).alias("i")).select("i.*").where(F.col("key").isNotNull())


def _report_state(entries: DataFrame) -> DataFrame:
    """The running aggregate behind the streaming report, one row per key.

    Besides the counts it keeps the times of the first and last batch that added
    to a key's occurrences and hits, and ``now``, the time of this batch. A
    replayed batch keeps its time. The times only tell batches apart
    (see :func:`_first_counted`), so a clock that was set back does no harm.
    """
    now = F.col("_now")
    items = _report_items(entries).withColumn("_now", F.current_timestamp())
    sums = [F.sum(c).alias(c) for c in ("n", "hits", "held", "held_hits")]
    times = [f(F.when(F.col(c) > 0, now)).alias(f"{name}_{c}")
             for c in ("n", "hits") for name, f in (("first", F.min), ("last", F.max))]
    return items.groupBy("kind", "key").agg(*sums, *times).withColumn("now", F.current_timestamp())


def _first_counted(count: str) -> Column:
    """Whether this batch, and none before it, added to ``count`` (n or hits) of a key."""
    return (F.col(f"first_{count}") == F.col("now")) & (F.col(f"last_{count}") == F.col("now"))


CANDIDATE_COLUMNS = ["section", "key", "n", "held", "held_hits"]
TOTALS = "totals"


def _candidates(changed: DataFrame, stop_words) -> DataFrame:
    """Rows of the changed state that compete for a place in a section."""
    kind, n, hits = F.col("kind"), F.col("n"), F.col("hits")

    def cand(section: str, value):
        return F.struct(F.lit(section).alias("section"), value.alias("n"))

    none = F.array().cast("array<struct<section:string,n:bigint>>")
    per_row = (
        F.when((kind == "word") & (n > 0),
               F.when(~is_stop_word("key", stop_words), F.array(cand("R1", n), cand("R6", n)))
               .otherwise(F.array(cand("R6", n))))
        .when(kind == S.ARTIST,
              F.when(hits > 0, F.array(cand("R2", n), cand("R3", hits))).otherwise(F.array(cand("R2", n))))
        .when((kind == S.TITLE) & (hits > 0), F.array(cand("R7", hits)))
        .otherwise(none)
    )
    return changed.select("key", "held", "held_hits", F.explode(per_row).alias("c")).select(
        F.col("c.section").alias("section"), "key", F.col("c.n").alias("n"), "held", "held_hits")


def chart_report(lines: DataFrame, out: str, checkpoint: str, k: int = 15,
                 stop_words=STOP_WORDS, quarantine: str | None = None,
                 available_now: bool = False) -> list[StreamingQuery]:
    """After every batch, R1 to R7 over all ok lines so far, in ``out/report``.

    The running state (one row per word, artist and title) is aggregated in
    update mode, so each batch sees only the keys that changed. Counts only
    grow, so a key outside a section's previous top k can enter it only by
    changing now: each section is re-ranked from its previous top k (kept in
    ``out/state``) and the changed keys. The three denominators grow by the
    keys counted for the first time in the batch. Per batch the work is the
    changed keys plus k rows per section, never the whole state. With
    ``quarantine`` a second query appends the bad lines there (line_id and
    source_file when the stream has them, status, raw). The lines need only a
    ``value`` column, so raw text files can feed it.
    """
    spark = lines.sparkSession
    entries = parse_lines(lines.select("value"))
    state_dir, report_dir = f"{out}/state", f"{out}/report"

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            _write_report_batch(spark, changed, batch_id, state_dir, report_dir, k, stop_words)
        finally:
            changed.unpersist()

    writer = _report_state(entries).writeStream.outputMode("update").foreachBatch(write)
    queries = [_start(writer, f"{checkpoint}/report", available_now, None)]
    if quarantine:
        keep = [c for c in ("line_id", "source_file") if c in lines.columns]
        bad = tag_lines(lines.select(*keep, "value")).where(F.col("status") != OK)
        writer = (bad.select(*keep, "status", "raw").writeStream.format("parquet")
                  .option("path", quarantine).outputMode("append"))
        queries.append(_start(writer, f"{checkpoint}/quarantine", available_now, None))
    return queries


def _write_report_batch(spark: SparkSession, changed: DataFrame, batch_id: int,
                        state_dir: str, report_dir: str, k: int, stop_words) -> None:
    new, new_hit, kind = _first_counted("n"), _first_counted("hits"), F.col("kind")
    added = changed.agg(
        F.count_if((kind == S.TITLE) & new).alias("titles"),
        F.count_if((kind == S.TITLE) & new_hit).alias("hit_titles"),
        F.count_if((kind == "word") & new).alias("vocabulary"),
    )
    candidates = _candidates(changed, stop_words)
    previous = _previous_snapshot(spark, state_dir, batch_id)
    if previous is not None:
        # At most k rows per section and one totals row.
        previous = previous.persist()
        candidates = candidates.unionByName(
            previous.where(F.col("section") != TOTALS).select(*CANDIDATE_COLUMNS))
        before = previous.where(F.col("section") == TOTALS).select(
            F.col("n").alias("titles"), F.col("held").alias("hit_titles"),
            F.col("held_hits").alias("vocabulary"))
        added = added.unionByName(before)
    # One row of three counts: the denominators as plain numbers for this batch.
    totals = added.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("titles", "hit_titles", "vocabulary")]).first()

    # Counts only grow, so a key's largest values are its latest.
    best = candidates.groupBy("section", "key").agg(
        F.max("n").alias("n"), F.max("held").alias("held"), F.max("held_hits").alias("held_hits"))
    order = Window.partitionBy("section").orderBy(F.col("n").desc(), F.col("key").asc())
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    ranked = ranked.persist()
    try:
        totals_row = spark.createDataFrame(
            [(TOTALS, "", totals.titles, totals.hit_titles, totals.vocabulary, 0)],
            "section string, key string, n bigint, held bigint, held_hits bigint, rank int")
        _write_batch(ranked.unionByName(totals_row).coalesce(1), state_dir, batch_id)

        # One pass over the ranked rows: Spark doesn't recognise the cached rows in both sides
        # of a union, and would restore and save the running state a second time.
        section = F.col("section")

        def place(name: Column, pct: Column) -> Column:
            return F.struct(name.alias("section"), pct.cast("double").alias("pct"))

        places = F.when(section == "R1", F.array(
            place(F.lit("R1"), F.lit(None)),
            place(F.lit("R4"), C.percent("held_hits", "held")),
            place(F.lit("R5"), C.percent("held_hits", F.lit(totals.hit_titles))),
        )).otherwise(F.array(place(
            section,
            F.when(section == "R6", C.percent("n", F.lit(totals.vocabulary)))
            .when(section == "R7", C.percent("n", F.lit(totals.titles))),
        )))
        report = ranked.select("rank", "key", "n", F.explode(places).alias("p")).select(
            "p.section", "rank", "key", "n", "p.pct")
        _write_batch(report.coalesce(1), report_dir, batch_id)
    finally:
        ranked.unpersist()
        if previous is not None:
            previous.unpersist()


def report_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The report written by the latest batch of :func:`chart_report`."""
    return latest_snapshot(spark, f"{out}/report")
